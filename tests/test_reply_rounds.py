"""The session in which the ranking of authors runs its rounds."""

from postmart.operators.graphs import EDGES_PER_TASK, _rounds_session


def test_rounds_take_as_many_tasks_as_the_graph_needs(spark):
    callers = spark.conf.get("spark.sql.shuffle.partitions")
    tasks = [int(_rounds_session(spark, edges).conf.get("spark.sql.shuffle.partitions")) for edges in (0, 10, 7 * EDGES_PER_TASK)]
    assert tasks == [1, 1, 8]
    assert spark.conf.get("spark.sql.shuffle.partitions") == callers
