"""Pure Python reference implementations and query plan helpers for operator tests."""


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_physical_plan(rows):
    """Return a DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def is_single_native_scan(rows):
    """Return whether a DataFrame's plan has no exchanges or Python UDFs."""
    return not any(
        operator in get_physical_plan(rows)
        for operator in ("Exchange", "Python", "Pandas", "InArrow")
    )
