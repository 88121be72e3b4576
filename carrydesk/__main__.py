"""Entry point for `python -m carrydesk` and `spark-submit`."""

from carrydesk.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
