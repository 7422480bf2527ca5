from ienami.cli import main

main()
