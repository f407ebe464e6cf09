"""Command-line entry point."""

from reelrank.cli import main

if __name__ == "__main__":
    main()
