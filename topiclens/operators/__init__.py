"""DataFrame-to-DataFrame operators of the topic-analysis chain."""
