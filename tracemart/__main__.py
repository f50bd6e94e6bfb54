"""Entry point for ``python -m tracemart``."""

from tracemart.cli import main

if __name__ == "__main__":
    main()
