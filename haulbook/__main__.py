from haulbook.cli import main

main()
