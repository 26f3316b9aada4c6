from firstday.cli import main

main()
