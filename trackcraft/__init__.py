"""trackcraft: clean, repair and summarise GPS recordings with Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function that declares its
work with Spark's DataFrame API, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans the shuffles.  Ordered work along a track or along
the whole timeline never puts a whole track in one task: see
:mod:`trackcraft.operators.sequence`.
"""

from trackcraft.session import prepare_session

__all__ = ["prepare_session"]
