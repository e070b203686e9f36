"""Entry point for ``python -m tillmark`` and ``spark-submit``."""

from tillmark.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
