"""Brute-force reference implementations of the joins, using all-pairs comparison."""

from tests import brute_force
from tests.llm.samples import words_of


def jaccard_classes(rows):
    """Return the ID, class and link count of each ``(doc_id, text)``, using word 5-grams and a 0.8 threshold."""
    ngrams = []
    for _, text in rows:
        words = words_of(text and text.lower())
        ngrams.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    nodes = range(len(rows))
    links = [
        (a, b)
        for a in nodes
        for b in nodes[:a]
        if 0 < 4 * len(ngrams[a] | ngrams[b]) <= 5 * len(ngrams[a] & ngrams[b])
    ]
    expected = []
    for component in brute_force.find_components(
        [*links, *zip(nodes, nodes, strict=True)]
    ):
        class_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        expected += [
            (rows[i][0], class_id, sum(i in link for link in links)) for i in component
        ]
    return expected


def edit_distance(left, right):
    """Return the Levenshtein distance between two lists."""
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def deduplicate_lines(rows, max_edits, min_words):
    """Return each ``(doc_id, text)`` without duplicate lines, plus total, exact and near-duplicate line counts."""
    seen, results = [], []
    for doc_id, text in sorted(rows):
        kept_lines, statuses = [], []
        for line in text.split("\n"):
            words = words_of(line)
            similar_length = (
                other for other in seen if abs(len(words) - len(other)) <= max_edits
            )
            candidates = (
                other
                for other in similar_length
                if min(len(words), len(other)) >= min_words
            )
            is_near_duplicate = any(
                edit_distance(words, other) <= max_edits for other in candidates
            )
            if words:
                statuses.append(
                    "exact"
                    if words in seen
                    else "near" if is_near_duplicate else "kept"
                )
                seen.append(words)
            if not words or statuses[-1] == "kept":
                kept_lines.append(line)
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(statuses),
                statuses.count("exact"),
                statuses.count("near"),
            )
        )
    return results
