"""CLI entry point for `python -m cloakroom` and `spark-submit`."""

from cloakroom.cli import main

if __name__ == "__main__":
    main()
