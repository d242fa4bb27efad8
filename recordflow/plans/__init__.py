"""Dataflow metadata, DataFrame construction and execution."""
