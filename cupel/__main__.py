from cupel.cli import main

main()
