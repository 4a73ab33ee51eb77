from wagebasket.cli import main

main()
