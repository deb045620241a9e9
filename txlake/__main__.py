"""Entry point for `python -m txlake` and `spark-submit`."""

from txlake.cli import main

if __name__ == "__main__":
    main()
