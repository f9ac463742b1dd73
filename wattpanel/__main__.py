from wattpanel.cli import main

main()
