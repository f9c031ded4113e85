from shedflow.cli import main

main()
