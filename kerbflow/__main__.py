"""``python -m kerbflow "12 seconds" "6 seconds"`` runs the five occupancy feeds."""

from kerbflow.streaming.feeds.app import main

if __name__ == "__main__":
    main()
