"""CLI entry point. Run `python -m gallerypulse`, or pass this file to spark-submit."""

from gallerypulse.cli import main

if __name__ == "__main__":
    main()
