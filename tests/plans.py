"""Reading a DataFrame's physical plan as text, through SQL's EXPLAIN."""

import uuid


def plan_text(df, mode: str = "FORMATTED") -> str:
    view = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"EXPLAIN {mode} SELECT * FROM {view}").collect()[0][0]
