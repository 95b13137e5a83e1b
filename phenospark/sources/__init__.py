"""Reading, validating, ingesting and storing tables."""

from phenospark.sources.tables import CohortInputs, InputSchemaError, load_inputs, read_table

__all__ = ["CohortInputs", "InputSchemaError", "load_inputs", "read_table"]
