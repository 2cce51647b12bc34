"""Entry point for `python -m fragmentkit` and `spark-submit`."""

from fragmentkit.cli import main

raise SystemExit(main())
