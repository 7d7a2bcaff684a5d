import pytest
from pyspark.sql.types import DecimalType, StringType

from sparecast.errors import ConfigurationError
from sparecast.frames import collect_bounded
from tests.builders import collect_sorted_tuples

INF, NAN = float("inf"), float("nan")


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "segments")) == 3
    with pytest.raises(ConfigurationError, match="at most 3 segments"):
        collect_bounded(spark.range(4), 3, "segments")
