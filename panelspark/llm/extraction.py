"""HTML main text extraction: label each block as content or boilerplate using a minimum cut.

The capacity of a block's terminal edge is the classifier's cost of mislabelling it. Adjacent and
sibling blocks are connected by edges that penalise different labels, so an ambiguous block takes
the label of its neighbours.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    length,
    lit,
    right,
    rint,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelspark.functions.columns import doubles_literal
from panelspark.functions.lottery import random_hash, uniform
from panelspark.llm.batches import ArrowTransform, with_arrow_columns
from panelspark.llm.expressions import (
    SENTENCE_END_PATTERN,
    unique_column_name,
    with_struct_fields,
)
from panelspark.llm.html_blocks import (
    ARTICLE,
    DENSEST,
    BOILERPLATE,
    OUTSIDE,
    UNMARKED,
    read_blocks,
)
from panelspark.llm.min_cut import min_cut_source_side

SAMPLE_PAGES = 1000

_BLOCKS_SCHEMA = """array<struct<
    text: string, tag: string, zone: string, link_share: double, steps: int, sibling: int>>"""

# The classifier's features are length (binned at these edges), link density and end punctuation.
_LENGTH_BIN_EDGES = (20, 80, 250)
# Labels derived from markup are noisy, so the prior keeps this weight in every estimate.
_PRIOR_SHARE = 0.4
_PRIOR_BLOCKS = 20

# Markup-based adjustments to the log-odds that a block is content.
_ZONE_LOG_ODDS = {
    BOILERPLATE: -12.0,
    OUTSIDE: -6.0,
    UNMARKED: -3.0,
    DENSEST: 2.0,
    ARTICLE: 2.5,
}
_TITLE_LOG_ODDS = 5.0
# Cut costs between adjacent blocks (decreasing with DOM distance) and between siblings.
_ADJACENCY_COST = 2.0
_SIBLING_COST = 0.5
# Capacities are quantised to integer multiples of this log-odds unit so that flows are exact.
_CAPACITY_UNIT = 0.01


def _parse_html_column(pages: DataFrame, html_col: str) -> DataFrame:
    """Replace an HTML column with its parsed blocks."""
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    def make_transform() -> ArrowTransform:
        return lambda batch: [pa.array(map(read_blocks, batch.to_pylist()), arrow_type)]

    return with_arrow_columns(
        pages,
        col(html_col).cast("string"),
        f"{html_col} {_BLOCKS_SCHEMA}",
        make_transform,
    )


def _block_type_index(block: Column) -> Column:
    """Return the index of a block's type in the classifier's log-odds list."""
    length_bin = sum(
        (length(block.text) > edge).cast("int") for edge in _LENGTH_BIN_EDGES
    )
    ends_sentence = right(block.text, lit(4)).rlike(f"{SENTENCE_END_PATTERN}$")
    return (
        4 * length_bin
        + 2 * (block.link_share > 0.5).cast("int")
        + ends_sentence.cast("int")
    )


def _prior_probabilities() -> list[float]:
    """Return the prior probability of content for each block type.

    Longer text and sentence-ending punctuation raise it; high link density lowers it.
    """
    return [
        1
        / (
            1
            + math.exp(
                0.4 - 0.7 * length_bin + 3.0 * is_link_heavy - 0.7 * ends_sentence
            )
        )
        for length_bin, is_link_heavy, ends_sentence in product(
            range(len(_LENGTH_BIN_EDGES) + 1), (0, 1), (0, 1)
        )
    ]


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    html_col: str = "html",
    seed: int = 0,
) -> list[float]:
    """Fit the log-odds of content for each block type on at most ``sample_pages`` pages.

    Pages that mark up their article or boilerplate provide weak labels for their blocks. The model
    learned from those blocks' features generalises to pages without such markup.
    """
    html_df = pages.select(col(html_col).alias("page"))
    candidates_df = html_df.where(
        uniform(["page"], seed, "pages") * html_df.count() < sample_pages
    )
    sample_df = candidates_df.orderBy(random_hash(["page"], seed, "pages")).limit(
        sample_pages
    )
    blocks_df = _parse_html_column(sample_df, "page").select(
        explode("page").alias("block")
    )
    zone = col("block.zone")
    counts_df = blocks_df.groupBy(_block_type_index(col("block"))).agg(
        count_if(zone == ARTICLE), count_if(zone.isin(ARTICLE, OUTSIDE, BOILERPLATE))
    )
    counts = {
        block_type: (n_content, n_labelled)
        for block_type, n_content, n_labelled in counts_df.collect()
    }
    log_odds = []
    for block_type, prior in enumerate(_prior_probabilities()):
        n_content, n_labelled = counts.get(block_type, (0, 0))
        smoothed_rate = (n_content + _PRIOR_BLOCKS * prior) / (
            n_labelled + _PRIOR_BLOCKS
        )
        probability = _PRIOR_SHARE * prior + (1 - _PRIOR_SHARE) * smoothed_rate
        log_odds.append(math.log(probability / (1 - probability)))
    return log_odds


def _build_flow_graph(blocks: Column, classifier: Sequence[float]) -> Column:
    """Build one flow graph node per block.

    Each node holds its ``terminal`` capacity, the capacity of the edge to the previous block
    (``before``), and the index of its previous ``sibling``.
    """
    type_log_odds = expr(doubles_literal(classifier))
    zone_log_odds = create_map(
        *(lit(item) for entry in _ZONE_LOG_ODDS.items() for item in entry)
    )

    def build_node(block: Column) -> Column:
        title_log_odds = when(block.tag == "h1", _TITLE_LOG_ODDS).otherwise(0.0)
        log_odds = (
            type_log_odds[_block_type_index(block)]
            + zone_log_odds[block.zone]
            + title_log_odds
        )
        adjacency_cost = _ADJACENCY_COST / greatest(block.steps, lit(1))
        return struct(
            rint(log_odds / _CAPACITY_UNIT).cast("int").alias("terminal"),
            rint(adjacency_cost / _CAPACITY_UNIT).cast("int").alias("before"),
            block.sibling.alias("sibling"),
        )

    return transform(blocks, build_node)


def _edges(nodes: list[dict]) -> Iterator[tuple[int, int, int]]:
    for index, node in enumerate(nodes[1:], 1):
        yield index - 1, index, node["before"]
        if node["sibling"] is not None:
            yield node["sibling"], index, round(_SIBLING_COST / _CAPACITY_UNIT)


def _solve_min_cuts(graphs: pa.Array) -> pa.Array:
    node_lists = (graph.as_py() for graph in graphs)
    content_masks = [
        min_cut_source_side([node["terminal"] for node in nodes], _edges(nodes))
        for nodes in node_lists
    ]
    return pa.array(content_masks, pa.list_(pa.bool_()))


def extract_main_text(
    pages: DataFrame, classifier: Sequence[float], html_col: str = "html"
) -> DataFrame:
    """Replace ``html_col`` with the page's main ``text`` and its code point count ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden content are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines. Malformed HTML is parsed on a best-effort basis, and long pages are
    not truncated. A null page or one without content yields an empty string. Rows are processed
    independently, so there is no shuffle, duplicate rows get identical text and empty input
    produces no rows.
    """
    blocks_col = unique_column_name(pages, "_blocks")
    parsed_df = _parse_html_column(
        pages.withColumnRenamed(html_col, blocks_col), blocks_col
    )
    content_mask = arrow_udf(_solve_min_cuts, "array<boolean>")(
        _build_flow_graph(col(blocks_col), classifier)
    )
    content = zip_with(
        col(blocks_col),
        content_mask,
        lambda block, is_content: when(is_content, block.text),
    )
    extracted_df = with_struct_fields(
        parsed_df, struct(array_join(content, "\n").alias("text"))
    )
    return extracted_df.drop(blocks_col).withColumn(
        "n_chars", length("text").cast("long")
    )
