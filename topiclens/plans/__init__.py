"""Named queries over a folder of corpus tables, and the batch jobs."""
