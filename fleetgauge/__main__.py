"""Run as `python -m fleetgauge`, or pass this file to spark-submit."""

import sys

from fleetgauge.cli import main

sys.exit(main())
