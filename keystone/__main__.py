from keystone.cli import main

main()
