from topiclens.plans.cli import main

main()
