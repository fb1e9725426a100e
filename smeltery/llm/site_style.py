"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

Pages from the same host share a template but differ in content. Their DOMs are merged into one
tree by grouping nodes by path, and two entropies are computed per node: one over its child layouts
and one over the distribution of its texts across pages. Low-importance branches are then pruned
from each page. Semantic markup is also used, because entropy cannot distinguish reader comments
from the article and gives no signal for a single-page site.

HTML is parsed once and never shuffled. The tree is built with partial aggregation, so even a host
with a third of all pages causes no skew. Each page looks up every node it shares with another page.
A site's common nodes are collected into one list whose length does not grow with the site. Rare
nodes are joined by path, once for all pages with the same paths, so no row holds an entire tree.
"""

from collections import ChainMap
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.arrays import Batches, iter_struct_lists
from smeltery.llm.expressions import sorted_distinct
from smeltery.llm.frames import null_safe_join, settle
from smeltery.llm.html_blocks import PageBlocks
from smeltery.llm.page_pruning import NodeDiversity, select_main_text
from smeltery.llm.texts import decode_texts, iter_slices

_NODE_TYPE = pa.struct(
    {"path": pa.int64(), "parent": pa.int32(), "style": pa.int64(), "role": pa.int8()}
)
_BLOCK_TYPE = pa.struct(
    {"node": pa.int32(), "text": pa.string(), "link_chars": pa.int32()}
)
_PARSED_SCHEMA = """
    nodes array<struct<path: bigint, parent: int, style: bigint, role: tinyint>>,
    blocks array<struct<node: int, text: string, link_chars: int>>
"""
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_ROOT_PATH = 0
_PAGES_PER_BATCH = 256
# A node is common if it is on at least this fraction of its site's pages. Does not affect results.
_MIN_COMMON_PAGE_FRACTION = 0.01


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, use_markup: bool = True
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's `html`.

    Text blocks are separated by blank lines. A branch is pruned if its importance is below
    `threshold` times that of the site's main node. A null or empty page yields empty text. A page
    whose `url` is null or has no host is treated as a single-page site. Pages with identical blocks
    are counted once in the tree, but each gets its own output row.
    """
    parsed_pages = parse_pages(pages)
    trees = build_style_trees(parsed_pages)
    keyed_pages = parsed_pages.withColumn("outline", xxhash64("site", "nodes.path"))
    common_nodes = settle(_collect_common_nodes(trees), "style_trees")
    rare_nodes = settle(_collect_rare_nodes(trees, keyed_pages), "rare_nodes")
    output_schema = parsed_pages.select("page_id", "url").schema.add("text", "string")
    prune = partial(_prune_batches, threshold, use_markup)
    joined_df = null_safe_join(keyed_pages, rare_nodes, ["site", "outline"], "left")
    return joined_df.join(common_nodes, "site", "left").mapInArrow(prune, output_schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into `page_id`, `url`, `site` (the host) and `PageBlocks` `nodes` and `blocks`."""
    url = col("url").cast("string")
    site = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
    html_df = pages.select(
        "page_id", url, site.alias("site"), col("html").cast("string")
    )
    passthrough_ddl = html_df.drop("html").schema.toDDL()
    return settle(
        html_df.mapInArrow(_parse_html_batches, f"{passthrough_ddl}, {_PARSED_SCHEMA}"),
        "pages",
    )


def build_style_trees(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per `site` and `path`, with `pages`, `chars` and two importance scores.

    `presentation` is the entropy of the node's layouts. `content` is one minus the length-weighted
    mean entropy of its texts across pages. Both use the site's page count as the logarithm base,
    so they range from 0 (identical on every page) to 1 (different on every page).
    """
    layout_features = transform(
        "nodes", lambda node: _feature_struct(node["path"], node["style"], lit(0))
    )
    text_features = transform(
        "blocks",
        lambda block: _feature_struct(
            col("nodes")[block["node"]]["path"],
            xxhash64(block["text"]),
            length(block["text"]),
        ),
    )
    features = concat(layout_features, sorted_distinct(text_features)).alias("features")
    distinct_pages = (
        parsed_pages.filter("site IS NOT NULL").select("site", features).distinct()
    )
    counts = distinct_pages.select("site", inline("features"))
    counts = counts.groupBy(*counts.columns).agg(count("*").alias("n"))
    n, is_layout = col("n"), col("chars") == 0
    nodes = counts.groupBy("site", "path").agg(
        F.sum(when(is_layout, n)).alias("pages"),
        F.sum(when(is_layout, n * log(n))).alias("layout_order"),
        F.sum(n * col("chars")).alias("chars"),
        F.sum(n * col("chars") * log(n)).alias("text_spread"),
    )
    nodes = settle(nodes, "style_nodes")
    roots = nodes.filter((col("path") == _ROOT_PATH) & (col("pages") > 1))
    site_sizes = roots.select("site", col("pages").alias("site_pages"))
    log_base = log("site_pages")
    return null_safe_join(nodes, site_sizes, ["site"]).select(
        "site",
        "path",
        "site_pages",
        "pages",
        "chars",
        (1 - coalesce(try_divide("text_spread", "chars"), lit(0)) / log_base).alias(
            "content"
        ),
        ((log("pages") - col("layout_order") / col("pages")) / log_base).alias(
            "presentation"
        ),
    )


def _feature_struct(path: Column, value: Column, char_count: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), char_count.alias("chars"))


def _is_common() -> Column:
    return col("pages") >= greatest(
        _MIN_COMMON_PAGE_FRACTION * col("site_pages"), lit(2)
    )


def _node_metrics_struct() -> Column:
    # Round so that floating-point summation order cannot affect tie-breaking.
    content, presentation = (F.round(name, 6) for name in ("content", "presentation"))
    return struct(
        "path", "pages", content.alias("content"), presentation.alias("presentation")
    )


def _collect_common_nodes(trees: DataFrame) -> DataFrame:
    """Collect each site's `common` nodes and the importance of its node with the most content."""
    content = _node_metrics_struct()["content"]
    return trees.groupBy("site").agg(
        collect_list(when(_is_common(), _node_metrics_struct())).alias("common"),
        max_by(content, struct(content * col("chars"), -content)).alias(
            "main_importance"
        ),
    )


def _collect_rare_nodes(trees: DataFrame, keyed_pages: DataFrame) -> DataFrame:
    """Collect the `rare` nodes (on multiple pages but not common) per `site` and `outline`."""
    rare_nodes = trees.filter((col("pages") > 1) & ~_is_common())
    rare_nodes = rare_nodes.select("site", "path", _node_metrics_struct().alias("node"))
    outlines = (
        keyed_pages.filter("site IS NOT NULL")
        .select("site", "outline", "nodes.path")
        .distinct()
    )
    paths = outlines.withColumn("path", explode("path"))
    matched_nodes = null_safe_join(paths, rare_nodes, ["site", "path"])
    return matched_nodes.groupBy("site", "outline").agg(
        collect_list("node").alias("rare")
    )


def _parse_html_batches(batches: Batches) -> Batches:
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in iter_slices(input_batch["html"])
    ):
        pages = [PageBlocks(html) for html in decode_texts(batch["html"])]
        yield (
            batch.drop_columns("html")
            .append_column(
                "nodes", pa.array([page.nodes for page in pages], pa.list_(_NODE_TYPE))
            )
            .append_column(
                "blocks",
                pa.array([page.blocks for page in pages], pa.list_(_BLOCK_TYPE)),
            )
        )


def _diversity_by_path(nodes: Sequence[tuple]) -> dict[int, NodeDiversity]:
    return {path: NodeDiversity(*metrics) for path, *metrics in nodes}


def _prune_batches(threshold: float, use_markup: bool, batches: Batches) -> Batches:
    for input_batch in batches:
        site_trees = {}
        for batch in pa.Table.from_batches([input_batch]).to_batches(_PAGES_PER_BATCH):
            texts = []
            main_importances = batch["main_importance"].fill_null(1.0).to_numpy()
            pages = zip(
                iter_struct_lists(batch["nodes"]),
                iter_struct_lists(batch["blocks"]),
                strict=True,
            )
            rare_nodes = list(iter_struct_lists(batch["rare"]))
            for i, (site, page) in enumerate(
                zip(batch["site"].to_pylist(), pages, strict=True)
            ):
                if site not in site_trees:
                    site_trees[site] = _diversity_by_path(
                        next(iter_struct_lists(batch["common"].slice(i, 1)))
                    )
                tree = (
                    ChainMap(site_trees[site], _diversity_by_path(rare_nodes[i]))
                    if rare_nodes[i]
                    else site_trees[site]
                )
                texts.append(
                    select_main_text(
                        *page, tree, threshold * main_importances[i], use_markup
                    )
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.utf8())
            )
