from quarterbook.cli import main

main()
