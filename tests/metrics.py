"""Helpers for reading Spark SQL metrics from an executed plan."""


def _iter_plan_nodes(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from _iter_plan_nodes(plan.children().apply(i))


def plan_metrics(df, name):
    """Return the named metric from each plan node that reports it. Collect ``df`` first."""
    node_metrics = (
        node.metrics()
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    )
    return [
        metrics.apply(name).value()
        for metrics in node_metrics
        if metrics.contains(name)
    ]
