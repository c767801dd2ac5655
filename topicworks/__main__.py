"""Entry point for `python -m topicworks` and for `spark-submit`."""

from topicworks.cli import main

if __name__ == "__main__":
    main()
