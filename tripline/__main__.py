"""CLI entry point: ``python -m tripline --help``."""

from tripline.cli import main

main()
