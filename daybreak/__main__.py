"""Entry point for ``python -m daybreak`` and ``spark-submit``."""

from daybreak.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
