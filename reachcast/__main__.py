"""CLI entry point: run ``python -m reachcast`` or pass this file to ``spark-submit``."""

from reachcast.cli import main

raise SystemExit(main())
