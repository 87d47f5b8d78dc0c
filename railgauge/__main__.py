"""Entry point for ``python -m railgauge``, also usable as the spark-submit application file."""

from railgauge.cli import main

if __name__ == "__main__":
    main()
