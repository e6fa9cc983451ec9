from portledger.cli import main

main()
