"""Merkle tree document fingerprints, implemented with built-in Spark functions only.

The tree has four levels: document, section, paragraph (split on line breaks) and phrase (a few
words). Boundaries use content-defined chunking: a section ends at a blank line or at a paragraph
whose hash meets the boundary condition, and a phrase ends at a word whose hash does, so an edit
affects only local boundaries. Equal root hashes imply equal texts; when roots differ, only the
differing subtrees need to be traversed. Phrases measure how much of an edited paragraph is
unchanged.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.texts import column, unique_column_name
from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table

# Two of the 16 possible leading hex digits sort below this, so sections average eight paragraphs.
_SECTION_BOUNDARY_THRESHOLD = "2"
_MEAN_PHRASE_WORDS = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Uses ``aggregate`` over an empty array because ``transform`` would deep-copy the result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _node_hash(level: str, content: Column) -> Column:
    """Hash the content with a level prefix so that text cannot collide with a higher-level node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _sum_bigints(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _split_into_nodes(
    items: Column,
    is_boundary: Callable[[Column], Column],
    make_node: Callable[[Column], Column],
) -> Column:
    """Split a non-empty array after each boundary item and apply ``make_node`` to each chunk."""

    def split_array(array: Column) -> Column:
        def build_nodes(starts: Column) -> Column:
            def build_chunk_node(start: Column, chunk_idx: Column) -> Column:
                end = F.coalesce(F.get(starts, chunk_idx + 1), F.size(array))
                return make_node(F.slice(array, start + 1, end - start))

            return F.transform(starts, build_chunk_node)

        positions = F.sequence(F.lit(1), F.size(array))
        ends = F.filter(
            positions, lambda position: is_boundary(F.element_at(array, position))
        )
        return _let(
            F.array_prepend(F.array_remove(ends, F.size(array)), 0), build_nodes
        )

    return _let(items, split_array)


def _parent_node(level: str, children: Column) -> Column:
    return _let(
        children,
        lambda nodes: F.struct(
            _node_hash(level, F.array_join(nodes["hash"], "")).alias("hash"),
            _sum_bigints(nodes["size"]).alias("size"),
            nodes.alias("children"),
        ),
    )


def _phrase_node(words: Column) -> Column:
    def build_leaf(text: Column) -> Column:
        size = (F.length(text) + 1).cast("bigint")
        return F.struct(_node_hash("phrase", text).alias("hash"), size.alias("size"))

    return _let(F.array_join(words, " "), build_leaf)


def _paragraph_node(text: Column) -> Column:
    def is_phrase_boundary(word: Column) -> Column:
        return F.crc32(word) % _MEAN_PHRASE_WORDS == 0

    return _parent_node(
        "paragraph",
        _split_into_nodes(F.split(text, " "), is_phrase_boundary, _phrase_node),
    )


def _paragraph_nodes(text: Column) -> Column:
    return F.transform(
        F.split(F.coalesce(text.cast("string"), F.lit("")), "\n"), _paragraph_node
    )


def _root_node(paragraphs: Column) -> Column:
    def is_section_boundary(paragraph: Column) -> Column:
        return (paragraph["size"] == 1) | (
            paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD
        )

    sections = _split_into_nodes(
        paragraphs, is_section_boundary, lambda chunk: _parent_node("section", chunk)
    )
    return _parent_node("document", sections)


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree. Null is treated as empty text, which has one empty paragraph.

    Every node has a ``hash`` and a ``size`` in code points, including the space or line break after
    each phrase. Nodes are nested through ``children``: root, sections, paragraphs, phrases.
    """
    return _root_node(_paragraph_nodes(text))


def merkle_outline(text: Column) -> Column:
    """Build ``merkle_tree`` without the phrase level: same hashes, but compact enough to store."""
    return _root_node(
        F.transform(_paragraph_nodes(text), lambda node: node.dropFields("children"))
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the size-weighted Dice coefficient (0 to 1) of two trees' distinct phrases.

    Each root counts as one extra character, so only identical texts score 1.
    """

    def get_leaf_keys(root: Column) -> Column:
        leaves = F.flatten(F.flatten(root["children"]["children"])["children"])
        # Use string keys because Spark compares struct elements pairwise instead of hashing them.
        keys = F.transform(
            leaves, lambda leaf: F.concat(leaf["size"], F.lit(":"), leaf["hash"])
        )
        return F.array_distinct(keys)

    def add_size(acc: Column, key: Column) -> Column:
        return acc + F.substring_index(key, ":", 1).cast("bigint")

    def sum_sizes(keys: Column) -> Column:
        return F.aggregate(keys, F.lit(0).cast("bigint"), add_size)

    def compute_dice(key_sets: Column) -> Column:
        return (
            2
            * sum_sizes(F.array_intersect(key_sets[0], key_sets[1]))
            / (sum_sizes(F.flatten(key_sets)) + 2)
        )

    dice_score = _let(F.array(get_leaf_keys(tree), get_leaf_keys(other)), compute_dice)
    return F.when(tree["hash"] == other["hash"], 1.0).otherwise(dice_score)


def first_edit_offset(tree: Column, other: Column) -> Column:
    """Return the code point offset of the first differing paragraph, or null for equal texts."""

    def find_diff_offset(node: Column, other_node: Column, levels: int) -> Column:
        hash_matches = F.zip_with(
            node["children"]["hash"], other_node["children"]["hash"], F.equal_null
        )
        first_diff_idx = F.coalesce(
            F.array_position(hash_matches, False) - 1, F.lit(0)
        ).cast("int")

        def compute_offset(child_idx: Column) -> Column:
            prefix_size = _sum_bigints(F.slice(node["children"]["size"], 1, child_idx))
            if levels == 1:
                return F.coalesce(prefix_size, F.lit(0))
            return prefix_size + find_diff_offset(
                *(F.get(n["children"], child_idx) for n in (node, other_node)),
                levels - 1,
            )

        return _let(first_diff_idx, compute_offset)

    return F.when(tree["hash"] != other["hash"], find_diff_offset(tree, other, 2))


def compare_versions(
    df: DataFrame, versions: Mapping[str, str], text: str = "text"
) -> DataFrame:
    """Fingerprint each row's text and compare it with the other versions in the same row.

    ``versions`` maps version names to column names. Adds ``fingerprint`` (the root hash) and, for
    each version, ``<name>_fingerprint``, ``near_<name>`` (the similarity) and ``<name>_first_edit``.
    Null texts are treated as empty, and runtime is linear in text length. Returns one row per input
    row, overwriting existing columns with the same names. No shuffle is required.
    """
    trees_col = unique_column_name(df, "trees")
    texts = F.array(
        *(column(name).cast("string") for name in (text, *versions.values()))
    )
    base_tree = F.col(trees_col)[0]
    output_cols = {"fingerprint": base_tree["hash"]}
    for i, name in enumerate(versions, 1):
        other_tree = F.col(trees_col)[i]
        output_cols[f"{name}_fingerprint"] = other_tree["hash"]
        output_cols[f"near_{name}"] = tree_similarity(base_tree, other_tree)
        output_cols[f"{name}_first_edit"] = first_edit_offset(base_tree, other_tree)
    return (
        df.withColumn(trees_col, F.transform(texts, merkle_tree))
        .withColumns(output_cols)
        .drop(trees_col)
    )


def locate_edits(
    versions: DataFrame, old: str, new: str, doc_id: str = "doc_id"
) -> DataFrame:
    """Find added and removed paragraphs by diffing each row's two Merkle trees top-down.

    Returns ``doc_id``, ``change`` (removed or added), the zero-based ``section`` index, the
    zero-based ``paragraph`` index within that section, and ``n_chars``. Rows with equal root hashes
    and sections present in both texts are pruned. Paragraphs that only moved are not reported.
    Duplicate input rows produce duplicate edits.
    """
    texts = F.array(column(old).cast("string"), column(new).cast("string"))
    trees_df = versions.select(
        column(doc_id).alias("doc_id"),
        F.explode(F.array(F.transform(texts, merkle_outline))),
    )
    changed_df = trees_df.filter(F.col("col")[0]["hash"] != F.col("col")[1]["hash"])
    root_hashes = F.col("col.hash").alias("roots")
    nodes_df = changed_df.select(
        "doc_id", root_hashes, F.posexplode("col").alias("side", "node")
    )
    for level in ("section", "paragraph"):
        exploded_df = nodes_df.select(
            "*", F.posexplode("node.children").alias(level, "child")
        )
        children_df = exploded_df.withColumns(
            {"node": F.col("child"), "hash": F.col("child.hash")}
        )
        level_df = materialize_table(children_df.drop("child"))
        other_side_df = level_df.select(
            "roots", "hash", (1 - F.col("side")).alias("side")
        ).distinct()
        nodes_df = lookup_join(
            level_df, other_side_df, ["roots", "hash", "side"], "left_anti"
        )

    change = F.when(F.col("side") == 0, "removed").otherwise("added").alias("change")
    n_chars = (F.col("node.size") - 1).alias("n_chars")
    return nodes_df.select("doc_id", change, "section", "paragraph", n_chars)
