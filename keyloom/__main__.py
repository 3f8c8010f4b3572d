"""Entry point for ``python -m keyloom``."""

from keyloom.cli import main

raise SystemExit(main())
