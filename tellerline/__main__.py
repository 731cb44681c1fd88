from tellerline.cli import main

main()
