"""Entry point for `python -m txnflow` and `spark-submit`."""

import sys

from txnflow.cli import main

sys.exit(main())
