import os
import tempfile

import pytest
from pyspark.sql import types as T
from edgewise.sources.tables import MissingColumnError, conform, SCHEMAS


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("e1",)], "entity string")
    with pytest.raises(MissingColumnError):
        conform(df, SCHEMAS["entity_text_short"], "entity_text_short")
