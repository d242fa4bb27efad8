"""Entry point for `python -m recordflow.llm`, also usable as the `spark-submit` application file."""

from recordflow.llm.cli import main

main()
