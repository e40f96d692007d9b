"""Extract the main text of web pages by removing site templates.

The first pass hashes every element's subtree and counts the distinct pages it appears on per host. The second pass
removes recurring subtrees. Recurrence alone cannot detect user comments, link lists that vary between pages, or the
navigation of a single-page site, so markup-based heuristics are applied as well.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.corpus import sanitise_text
from sitebeacon.llm.html_tree import HEADINGS, Element, parse_page
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.tasks import Columns, rows_to_columns, map_batches, iter_rows
from sitebeacon.operators.skew import skew_aware_join

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_ITEM_TAGS = {"li", "dd", "dt", "tr", "td", "th", "thead", "tbody"}
_MAX_LINK_DENSITY = 0.7
# Templates on at least this fraction of a host's pages are joined by site, others by page. Does not affect results.
_SITEWIDE_SHARE = 0.01


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's distinct pages that a subtree must appear on.

    The fraction is ignored once `enough_pages` is reached, so sections of a large host can have their own templates.
    """

    pages: int
    share: float
    enough_pages: int | None = None

    def condition(self) -> str:
        """Return the threshold as a SQL predicate on a subtree's `pages` and its host's `site_pages`."""
        has_enough_pages = (
            "false" if self.enough_pages is None else f"pages >= {self.enough_pages}"
        )
        return f"(pages >= {self.pages} AND (pages >= {self.share} * site_pages OR {has_enough_pages}))"


def extract_main_text(
    pages: DataFrame,
    *,
    boxes: RecurrenceThreshold = RecurrenceThreshold(3, 0.01, 100),
    prose: RecurrenceThreshold = RecurrenceThreshold(5, 0.6),
) -> DataFrame:
    """Extract the article text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` and `template_chars`, the number of characters removed as recurring content. A
    subtree is a template if it meets the `boxes` threshold. Paragraphs within the article must meet the `prose`
    threshold, because articles can also share text. Duplicates of an article count as one page. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null or empty HTML produces empty text. Pages whose URL has no host have no template and are cleaned using
    markup heuristics only. Rows with null or duplicate ids are processed normally. Other columns are ignored.
    Empty input produces empty output.
    """
    with StepStore() as steps:
        occurrences = _get_subtree_occurrences(steps, pages)
        templates = steps.store(
            _find_recurring_subtrees(steps, occurrences, boxes, prose)
        )
        # Per-site lists are bounded by subtrees per page / _SITEWIDE_SHARE. Per-page lists are bounded by page size.
        site_lookup = _build_template_lookup(templates.filter("sitewide"), "site")
        page_lookup = _build_template_lookup(
            skew_aware_join(
                occurrences, templates.filter("NOT sitewide"), ["site", "subtree"]
            ),
            "page",
        )
    joined = (
        _with_site_and_page_keys(pages)
        .join(site_lookup, "site", "left")
        .join(page_lookup, "page", "left")
    )
    return map_batches(
        joined,
        _extract_batch,
        "page_id long, url string, text string, template_chars long",
    )


def find_templates(
    pages: DataFrame, *, boxes: RecurrenceThreshold, prose: RecurrenceThreshold
) -> DataFrame:
    """Return the recurring `subtree` hashes per `site`. `pervasive` flags those common enough to remove from prose."""
    return _find_recurring_subtrees(
        StepStore(), _get_subtree_occurrences(StepStore(), pages), boxes, prose
    ).drop("sitewide")


def extract_page_text(
    body: Element, recurring: Collection[int] = (), pervasive: Collection[int] = ()
) -> tuple[str, int]:
    """Return a parsed page's article text and the number of characters in the removed recurring subtrees."""
    article = _find_article(body, recurring, pervasive)
    is_template = _make_template_predicate(article, recurring, pervasive)

    def should_keep(element: Element) -> bool:
        is_title = (
            element.holds_title
            and (article is not body)
            and element.tag not in ("aside", "nav", "footer")
        )
        return (is_title or not _is_boilerplate(element, body)) and not is_template(
            element
        )

    nodes = list(_walk(article, should_keep))
    text = " ".join(node for node in nodes if isinstance(node, str))
    if not recurring:
        return text, 0
    retained_nodes = {article, *nodes}
    removed_subtrees = _find_outermost(
        body,
        lambda element: element.digest in recurring and element not in retained_nodes,
    )
    return text, sum(
        element.chars
        for element in removed_subtrees
        if article not in _list_elements(element)
    )


def _get_subtree_occurrences(steps: StepStore, pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_site_and_page_keys(pages)
        .filter("site IS NOT NULL")
        .select("site", "page", "html")
    )
    schema = "site long, page long, article long, subtrees array<long>"
    hashed = steps.store(map_batches(pages_with_host, _hash_subtrees, schema))
    # Append a null subtree as a sentinel for the page itself, so the same aggregation also counts pages per site.
    return hashed.selectExpr(
        "site", "page", "article", "explode(array_append(subtrees, NULL)) AS subtree"
    )


def _find_recurring_subtrees(
    steps: StepStore,
    occurrences: DataFrame,
    boxes: RecurrenceThreshold,
    prose: RecurrenceThreshold,
) -> DataFrame:
    counts = occurrences.groupBy("site", "subtree").agg(
        F.count_distinct("article").alias("pages")
    )
    counts = steps.store(counts.filter(F.col("pages") >= boxes.pages))
    site_counts = counts.filter("subtree IS NULL").selectExpr(
        "site", "pages AS site_pages"
    )
    recurring = skew_aware_join(
        counts.filter("subtree IS NOT NULL"), site_counts, ["site"]
    ).filter(boxes.condition())
    sitewide_expr = f"pages >= {_SITEWIDE_SHARE} * site_pages AS sitewide"
    return recurring.selectExpr(
        "site", "subtree", f"{prose.condition()} AS pervasive", sitewide_expr
    )


def _build_template_lookup(templates: DataFrame, key: str) -> DataFrame:
    lookup_df = templates.groupBy(key).agg(
        F.expr(f"collect_set(subtree) AS {key}_recurring"),
        F.expr(f"collect_set(IF(pervasive, subtree, NULL)) AS {key}_pervasive"),
    )
    return StepStore().lookup(lookup_df, f"64 + 16 * size({key}_recurring)")


def _with_site_and_page_keys(pages: DataFrame) -> DataFrame:
    """Add `site` and `page` hash keys, as ids may be null or duplicated. A collision only enlarges a template list."""
    host = F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    )
    site = F.when(host.isNotNull(), F.shiftrightunsigned(F.xxhash64(host), 1)).alias(
        "site"
    )
    pages = pages.select(
        site,
        F.expr("bigint(page_id) AS page_id"),
        F.expr("string(url) AS url"),
        sanitise_text("html"),
    )
    return pages.withColumn("page", F.xxhash64("site", "html"))


def _hash_subtrees(batch: pa.RecordBatch) -> Columns:
    def hash_page(site: int, page: int, html: str) -> tuple:
        body = parse_page(html, site)
        article_hash = (
            xxhash.xxh3_64_intdigest(extract_page_text(body)[0].encode()) >> 1
        )
        return (
            site,
            page,
            article_hash,
            list({element.digest for element in _list_elements(body)}),
        )

    return rows_to_columns(hash_page(*row) for row in iter_rows(batch))


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    def get_templates(key: str, row_index: int) -> list[set[int]]:
        return [
            set(batch[f"{key}_{suffix}"][row_index].as_py() or ())
            for suffix in ("recurring", "pervasive")
        ]

    extracted, site_cache = [], {}
    for row_index, (site, html) in enumerate(iter_rows(batch.select(["site", "html"]))):
        if site not in site_cache:
            site_cache[site] = get_templates("site", row_index)
        templates = [
            site_hashes | page_hashes if page_hashes else site_hashes
            for site_hashes, page_hashes in zip(
                site_cache[site], get_templates("page", row_index)
            )
        ]
        extracted.append(extract_page_text(parse_page(html, site or 0), *templates))
    return batch["page_id"], batch["url"], *rows_to_columns(extracted)


def _walk(
    root: Element, should_visit: Callable[[Element], bool]
) -> Iterator[Element | str]:
    """Yield descendant elements and text blocks in document order. Iterative, as pages can be very deeply nested."""
    stack = root.content[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
        elif should_visit(node):
            yield node
            stack += node.content[::-1]


def _list_elements(
    root: Element, should_visit: Callable[[Element], bool] = bool
) -> list[Element]:
    return [node for node in _walk(root, should_visit) if not isinstance(node, str)]


def _find_outermost(
    root: Element, predicate: Callable[[Element], bool]
) -> list[Element]:
    parents = [root, *_list_elements(root, lambda element: not predicate(element))]
    return [
        child for element in parents for child in element.children if predicate(child)
    ]


def _is_boilerplate(element: Element, body: Element) -> bool:
    """Return whether an element's markup indicates boilerplate. Article wrappers can look similar and are exempt."""
    is_wrapper = (
        element.is_article
        or element.tag in ("div", "form")
        and 2 * element.chars > body.chars
    )
    if (
        element.holds_main
        or is_wrapper
        and (element.holds_title or element.holds_article and element.may_be_layout)
    ):
        return False
    is_link_list = (
        element.link_chars > _MAX_LINK_DENSITY * element.chars
        and element.tag in ("div", "ul", "ol", "td")
    )
    return element.is_furniture or is_link_list and not element.holds_title


def _find_article(
    body: Element, recurring: Collection[int], pervasive: Collection[int]
) -> Element:
    """Find the element marked up as the article, falling back to the innermost one with the title and main text."""
    elements = _list_elements(body, lambda element: not _is_boilerplate(element, body))
    weights = _compute_prose_weights([body, *elements], recurring, pervasive)
    candidates = [element for element in elements if element.is_article]
    article = max(
        [element for element in candidates if element.tag == "article"]
        or candidates
        or [body],
        key=weights.get,
    )
    while article.tag != "article":
        children = [child for child in article.children if child in weights]
        best = max(children, key=weights.get, default=None)
        has_prose = len(article.children) < len(article.content) or any(
            child.tag in _PROSE_TAGS or child.holds_title and not best.holds_title
            for child in children
            if child is best or child.digest not in recurring
        )
        if not children or has_prose:
            break
        # Sections of an article tend to share a structure, so give more weight to siblings with the same shape.
        siblings = [child for child in children if child is not best]
        if weights[best] < sum(
            weights[child] * (10 if child.shape == best.shape else 1.5)
            for child in siblings
        ):
            break
        article = best
    return article


def _compute_prose_weights(
    elements: list[Element], recurring: Collection[int], pervasive: Collection[int]
) -> dict[Element, float]:
    """Weight each element by the longest group of sibling text blocks in its subtree. Expects document order.

    Text next to the title counts double. Recurring subtrees keep a small weight, so a page that consists only of
    recurring content still retains its largest subtree.
    """
    weights = {}
    for element in reversed(elements):
        block_weight, max_nested_weight = 0, 0
        for node in element.content:
            if isinstance(node, str):
                block_weight += len(node)
            elif isinstance(node.content[0], str):
                block_weight += weights.get(node, 0) * (1 + element.holds_title)
            else:
                max_nested_weight = max(max_nested_weight, weights.get(node, 0))
        cap_factor = (
            0.01
            if element.digest in pervasive
            else 0.1 if element.digest in recurring else 2
        )
        weights[element] = min(
            max(block_weight, max_nested_weight), cap_factor * element.chars
        )
    return weights


def _make_template_predicate(
    article: Element, recurring: Collection[int], pervasive: Collection[int]
) -> Callable[[Element], bool]:
    """Build a predicate for an article's template elements. Mostly recurring prose implies near-duplicates and is kept."""
    elements = (
        _list_elements(article, lambda element: not element.is_furniture)
        if recurring
        else []
    )
    prose_shapes = {
        element.shape for element in elements if element.digest not in recurring
    }

    def is_prose(element: Element) -> bool:
        return element.tag in _PROSE_TAGS or element.shape in prose_shapes

    repeated_chars = sum(
        node.chars
        for node in elements
        if node.digest in pervasive and is_prose(node) and not node.children
    )

    def is_template(element: Element) -> bool:
        if (
            element.digest not in recurring
            or element.tag in _ITEM_TAGS
            or not prose_shapes
        ):
            return False
        if is_prose(element):
            return element.digest in pervasive and 2 * repeated_chars <= article.chars
        return element.digest in pervasive or 2 * element.chars <= article.chars

    return is_template
