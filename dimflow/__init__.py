"""dimflow: enrich device readings with a changing device table, on Spark.

The library splits wide metric dumps into facts and a dimension, moves them
through framed Avro topics (modelled as tables in the message-queue shape),
and joins them back in three ways: a batch inner join, a stream-table left
join that uses the dimension as it stood when each fact arrived, and a
buffered join that holds a fact until its device is first described.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
