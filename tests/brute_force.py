"""Brute-force reference implementations for logic that can't be expressed in SQL."""


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current_row = [i]
        for j, b in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (a != b),
                )
            )
        previous_row = current_row
    return previous_row[-1]
