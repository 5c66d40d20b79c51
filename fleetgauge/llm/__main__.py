"""Run one corpus operator: `python -m fleetgauge.llm COMMAND INPUT OUTPUT`."""

from fleetgauge.llm.cli import main

if __name__ == "__main__":
    main()
