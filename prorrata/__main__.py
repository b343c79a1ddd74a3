"""Entry point for ``python -m prorrata`` and for spark-submit."""

from prorrata.cli import main

if __name__ == "__main__":
    main()
