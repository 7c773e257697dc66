"""Entry point for `python -m wordtide` and for `spark-submit`."""

from wordtide.cli import main

if __name__ == "__main__":
    main()
