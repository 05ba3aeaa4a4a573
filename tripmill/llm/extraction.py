"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, with one node per element path. Template elements have the same layout and
text across a site's pages, while articles vary. Each node is therefore given an importance score based on the entropy
of its presentation and content, and low-importance branches are pruned from every page.

The tree is a DataFrame with one row per node, built with aggregations and joins, so no task holds all pages of a host.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.arrays import split_batches
from tripmill.llm.dom import ParsedPage, stable_hash
from tripmill.llm.frames import join_aggregated, ensure_parallelism, store

_BATCH_BYTES = 1 << 20

# A node's children are weighted by _ATTENUATION ** (number of styles); its own presentation gets the remaining weight.
_ATTENUATION = 0.9

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

_ELEMENT_FIELDS = {
    "node": pa.int64(),
    "lineage": pa.list_(pa.int64()),
    "label": pa.string(),
    "furniture": pa.bool_(),
    "is_article": pa.bool_(),
    "style": pa.int64(),
    "share": pa.float64(),
    "text_share": pa.float64(),
    "features": pa.list_(pa.int64()),
}
_OUTLINE_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "layout": pa.int64(),
        "elements": pa.list_(pa.struct(_ELEMENT_FIELDS)),
    }
)
_BLOCK_TYPE = pa.struct({"node": pa.int64(), "text": pa.string()})
_PAGE_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "layout": pa.int64(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning the site style tree.

    A branch is pruned if neither it nor any text in it reaches ``threshold`` times the site's highest text importance.

    Entropy cannot separate content from template on a single-page host, or user comments from an article. With
    ``use_markup``, elements marked up as boilerplate (menus, ads, comments, etc.) or placed alongside the article get
    importance 0, and text directly inside an ``article`` or ``main`` element gets importance 1.
    """

    threshold: float = 0.4
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of each row's ``html``, minus the noise in its host's style tree.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Null HTML, or HTML with no main text, yields an empty string. Malformed and truncated markup is parsed best-effort.
    A page without a host is treated as its own site. Null and duplicate ids are preserved, and duplicate pages are each
    counted; entropy prunes nothing from a site whose pages are all identical. Other columns are ignored, and an empty
    input returns no rows.
    """
    site_pages = _with_site(pages)
    outlines = _build_outlines(site_pages)
    noise_nodes = store(
        _build_style_tree(outlines, pruning).where("noise").select("node")
    )
    layouts = outlines.select(
        "layout", F.col("elements.node").alias("nodes")
    ).distinct()
    layout_noise = layouts.select("layout", F.explode("nodes").alias("node")).join(
        noise_nodes, "node", "semi"
    )
    noise_by_layout = store(
        layout_noise.groupBy("layout").agg(F.collect_list("node").alias("noise"))
    )

    blocks = site_pages.mapInArrow(
        _extract_text_blocks, from_arrow_schema(_PAGE_TEXT_SCHEMA)
    ).join(noise_by_layout, "layout", "left")
    main_blocks = F.filter(
        "blocks",
        lambda block: F.col("noise").isNull() | ~F.array_contains("noise", block.node),
    )
    return blocks.select(
        "page_id", "url", F.array_join(main_blocks.getField("text"), "\n").alias("text")
    )


def build_site_style_tree(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return the style trees used by ``extract_main_text``, for inspecting why a branch was pruned or kept.

    Each ``node`` of a ``site`` has its ``label``, its ``lineage`` up to the root, its number of ``pages``, its
    ``presentation`` and ``content`` scores, its composite ``importance``, and a ``noise`` flag.
    """
    return _build_style_tree(_build_outlines(_with_site(pages)), pruning)


def _with_site(pages: DataFrame) -> DataFrame:
    html, url = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("html", "url")
    )
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    site = F.coalesce(host, F.sha2(html, 256)).alias("site")
    df = ensure_parallelism(pages.select("page_id", "url", "html"))
    return df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        site,
        html.alias("text"),
    )


def _build_outlines(site_pages: DataFrame) -> DataFrame:
    return store(
        site_pages.select("site", "text").mapInArrow(
            _extract_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
        )
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, ParsedPage]]:
    """Yield each page's layout (a hash of its nodes) and the parsed page. Pages sharing a layout are pruned alike."""
    for site, html in zip(batch["site"].to_pylist(), batch["text"].to_pylist()):
        page = ParsedPage(site, html)
        yield stable_hash(str([element.node for element in page.elements])), page


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        layouts, outlines = zip(
            *(
                (layout, _to_element_records(page))
                for layout, page in _parse_pages(batch)
            )
        )
        yield pa.record_batch([batch["site"], layouts, outlines], _OUTLINE_SCHEMA)


def _to_element_records(page: ParsedPage) -> list[dict]:
    """Return one record per element, with its texts hashed. An element's children and own text are weighted equally."""
    features = {element.node: set() for element in page.elements}
    for element, text in page.blocks:
        features[element.node].add(stable_hash(text))
    part_counts = {
        element.node: sum(element.children.values()) + bool(features[element.node])
        for element in page.elements
    }
    return [
        {
            "node": element.node,
            "lineage": [ancestor.node for ancestor in element.lineage()],
            "label": element.label,
            "furniture": element.furniture,
            "is_article": element.is_article,
            "style": stable_hash(" ".join(element.style)),
            "share": 1 / part_counts[element.parent.node] if element.parent else 1,
            "text_share": (
                1 / part_counts[element.node] if features[element.node] else 0
            ),
            "features": list(features[element.node]),
        }
        for element in page.elements
    ]


def _extract_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        parsed = (
            (layout, [(element.node, text) for element, text in page.blocks])
            for layout, page in _parse_pages(batch)
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *map(list, zip(*parsed))],
            _PAGE_TEXT_SCHEMA,
        )


def _compute_node_entropies(outlines: DataFrame) -> DataFrame:
    """Compute two entropy scores per node, using its page count as the log base. Both are 1 for a single page.

    ``presentation`` is the entropy of the node's styles. ``content`` is 1 minus the mean entropy of its texts across
    pages, where a text that appears on n pages has entropy log n. Each page has equal weight in that mean.
    """
    elements = outlines.select("site", F.inline("elements"))
    node_cols = ["site", "node", "lineage", "label", "is_article"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("pages", "furniture", "share", "text_share")
    ]
    element_counts = elements.withColumns(
        {"pages": F.lit(1), "furniture": F.col("furniture").cast("int")}
    )
    by_style = element_counts.groupBy(*node_cols, "style").agg(*sum_exprs)
    style_spread = (F.sum(F.col("pages") * F.log("pages")) / F.sum("pages")).alias(
        "style_spread"
    )
    nodes = by_style.groupBy(*node_cols).agg(
        *sum_exprs, F.count("*").alias("styles"), style_spread
    )

    features = elements.select(
        "node",
        F.size("features").alias("texts"),
        F.explode("features").alias("feature"),
    )
    feature_weight = F.sum(1 / F.col("texts")).alias("say")
    by_feature = features.groupBy("node", "feature").agg(
        F.count("*").alias("n"), feature_weight
    )
    text_stats = by_feature.groupBy("node").agg(
        (F.sum(F.col("say") * F.log("n")) / F.sum("say")).alias("text_spread")
    )

    def to_importance(spread_col: str) -> Column:
        return F.round(1 - F.col(spread_col) / F.log(F.greatest("pages", F.lit(2))), 9)

    scores = {
        "presentation": to_importance("style_spread"),
        "content": to_importance("text_spread"),
    }
    return (
        nodes.join(text_stats, "node", "left")
        .withColumns(scores)
        .drop("style_spread", "text_spread")
    )


def _compute_branch_importance(nodes: DataFrame) -> DataFrame:
    """Compute each node's composite ``importance`` and ``best_text``, the highest text score in its branch.

    Composite importance combines a node's presentation with the mean importance of its children and its own text. The
    recursion is linear, so each node's contribution is propagated to all its ancestors in one pass, scaled by the
    product of the weights along the path.
    """
    child_weight = F.pow(F.lit(_ATTENUATION), "styles")
    own_text_score = (
        F.col("text_share") / F.col("pages") * F.coalesce("worth", F.lit(0))
    )
    own_score = F.when(F.col("marked"), 0.0).otherwise(
        (1 - child_weight) * F.col("presentation") + child_weight * own_text_score
    )
    ancestors = F.posexplode("lineage").alias("steps", "node")
    ancestor_window = Window.partitionBy("descendant").orderBy("steps")
    return (
        nodes.select(
            F.col("node").alias("descendant"),
            own_score.alias("own"),
            "worth",
            ancestors,
        )
        .join(nodes.select("node", "styles", "pages", "share"), "node")
        .withColumn(
            "weight",
            F.coalesce(
                child_weight * F.lag("share").over(ancestor_window) / F.col("pages"),
                F.lit(1.0),
            ),
        )
        .withColumn("part", F.col("own") * F.product("weight").over(ancestor_window))
        .groupBy("node")
        .agg(
            F.round(F.sum("part"), 9).alias("importance"),
            F.max("worth").alias("best_text"),
        )
    )


def _build_style_tree(outlines: DataFrame, pruning: PruningConfig) -> DataFrame:
    is_boilerplate = F.lit(pruning.use_markup) & (F.col("furniture") == F.col("pages"))
    is_article = F.lit(pruning.use_markup) & F.col("is_article")
    text_score = (
        F.when(is_boilerplate, 0.0).when(is_article, 1.0).otherwise(F.col("content"))
    )
    nodes = store(
        _compute_node_entropies(outlines).withColumns(
            {"marked": is_boilerplate, "worth": text_score}
        )
    )

    thresholds = (
        nodes.where(~F.col("marked"))
        .groupBy("site")
        .agg((F.max("content") * pruning.threshold).alias("bar"))
    )
    should_prune = F.col("marked") | (
        F.greatest("importance", "best_text") < F.col("bar")
    )
    scored_nodes = store(
        join_aggregated(
            nodes.join(_compute_branch_importance(nodes), "node"), thresholds, "site"
        ).withColumn("low", should_prune)
    )

    pruned_roots = scored_nodes.where("low").select(F.col("node").alias("ancestor"))
    pruned_nodes = scored_nodes.select(
        "node", F.explode("lineage").alias("ancestor")
    ).join(pruned_roots, "ancestor", "semi")
    noise_flags = pruned_nodes.groupBy("node").agg(F.lit(True).alias("noise"))
    tree = scored_nodes.join(noise_flags, "node", "left").fillna(False, ["noise"])
    return tree.select(
        "site",
        "node",
        "label",
        "lineage",
        "pages",
        "presentation",
        "content",
        "importance",
        "noise",
    )
