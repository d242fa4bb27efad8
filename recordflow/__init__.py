"""Metadata-driven record validation and routing on Apache Spark."""

from recordflow.errors import CountMismatch, SinkFailure, SpecError
from recordflow.formats import FileFormat
from recordflow.functions.rules import Rule
from recordflow.operators.add_fields import NewField, add_fields
from recordflow.operators.messages import to_messages
from recordflow.operators.validate import Validation, validate
from recordflow.plans.dataflow import Dataflow
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import run_flow
from recordflow.plans.spec import Flow, parse_flow
from recordflow.plans.vocabulary import Vocabulary
from recordflow.sinks.topics import KafkaBroker

__all__ = [
    "CountMismatch",
    "Dataflow",
    "Endpoints",
    "FileFormat",
    "Flow",
    "KafkaBroker",
    "NewField",
    "Rule",
    "SinkFailure",
    "SpecError",
    "Validation",
    "Vocabulary",
    "add_fields",
    "parse_flow",
    "run_flow",
    "to_messages",
    "validate",
]
