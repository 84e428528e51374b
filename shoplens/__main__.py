import sys

from shoplens.cli import main

main(sys.argv[1:])
