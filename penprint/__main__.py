"""Entry point for `python -m penprint` and spark-submit."""

from penprint.cli import main

if __name__ == "__main__":
    main()
