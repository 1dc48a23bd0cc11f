"""Entry point for `python -m switchback` and for `spark-submit`."""

from switchback.cli import main

if __name__ == "__main__":
    main()
