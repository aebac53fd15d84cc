"""Brute-force reference implementations for testing operators."""

from itertools import combinations


def reference_connected_components(items, are_linked):
    """Map each key of `items` to the smallest key in its connected component; `are_linked` on values defines edges."""
    component_by_key = {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if component_by_key[left] is not component_by_key[right] and are_linked(
            items[left], items[right]
        ):
            merged = component_by_key[left] | component_by_key[right]
            component_by_key.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in component_by_key.items()}
