"""What a plan does before its first shuffle."""

SHUFFLE = "Exchange hashpartitioning"


def counts_while_reading(df, capsys) -> bool:
    """Whether the tasks that read the input also group it, and so hold its groups in memory."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert SHUFFLE in plan
    return "Aggregate" in plan[plan.rindex(SHUFFLE):]
