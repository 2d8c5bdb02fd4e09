"""Entry point for `python -m shiftdesk` and `spark-submit`."""

from shiftdesk.cli import main

main()
