"""Extracts the main text of web pages with a style tree per site.

Pages of one host share templates. Merged into one tree (Yi, Liu and Li,
"Eliminating Noisy Information in Web Pages for Data Mining", 2003), a branch
that nearly always looks and reads the same carries little information: its
importance is the entropy of its presentation styles and of its contents over
the host's different pages. Such branches are removed from each page. Branches
that name themselves as menus, adverts, comments and the like are removed too,
unless they hold much of the host's text and differ from page to page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, stored

# A branch is judged once this many different pages of its host have it.
FEWEST_PAGES = 10
LEAST_IMPORTANCE = 0.1
CONTENT_SHARE = 0.9
# A branch with the name of a menu or an advert is text all the same if its
# importance and its share of the text reach so much.
TEXT_IMPORTANCE, TEXT_SHARE = 0.5, 0.5

# Where a block stands: in none of these, in an article, in the main part, or in an article there.
PAGE, ARTICLE, MAIN, MAIN_ARTICLE = range(4)
# How much more a character counts in an article, and in a part with the page's first heading.
ARTICLE_WEIGHT, HEADING_WEIGHT = 2, 4

# Elements whose content is no text of the page.
SKIPPED = frozenset("script style title noscript template textarea select svg math iframe object video audio canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot
    thead tr ul""".split())
# Elements that are closed by the start of another one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
          "th": {"td", "th"}}
HOLDERS = frozenset("ul ol dl table div section article main body".split())
NOISE_TAGS = frozenset("nav footer aside form menu dialog button".split())
# Around an article these were not closed, or hold the whole page.
LEFT_OPEN = frozenset("nav menu header form".split())
# Words in class, id or role that name a branch as something other than the article.
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share
    sharing social related recommended comment comments commentlist reply replies respond disqus discussion breadcrumb
    breadcrumbs pagination pager widget""".split())
LAYOUT_NAMES = frozenset("nav navigation navbar menu sidebar footer header masthead topbar toolbar complementary contentinfo".split())
CONTENT_NAMES = frozenset("content article post entry main story body text".split())
# Words that say little about what a branch holds.
PLAIN_NAMES = frozenset("""area bar block bottom box button buttons center column container count div form group icon icons
    inline inner item items left link links list module outer panel right row section slot small top unit wrap wrapper
    articles news posts stories""".split())
# A name that starts so tells of the branch's state, as "has-related" does.
STATE_NAMES = frozenset("has have is no not with without".split())

_TOKEN = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>?|<[!?][^>]*>?|[^<]+|<""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_MARKED = re.compile(r"class|id|role|hidden|style", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """A block of text, the branch it stands in and whether that belongs to an article or the main part."""

    branch: str
    style: str
    text: str
    part: int
    named_noise: bool = False


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no text of the page by its tag, or hidden."""
    if tag in ("html", "body", "article", "main") and not in_article:
        return False
    return (tag in NOISE_TAGS or (tag == "header" and not in_article)
            or bool(_MARKED.search(attributes) and _HIDDEN.search(attributes)))


def _is_named_noise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether one of an element's names is that of a menu, an advert or the like, and none is that of a text."""
    if tag in ("html", "body", "main") and not in_article or not _MARKED.search(attributes):
        return False
    names = [[n.lower() for n in _NAME_PARTS.findall(name)] for _, value in _NAMED.findall(attributes)
             for name in value.strip("\"'").split()]
    if any(CONTENT_NAMES.intersection(name) and not NOISE_NAMES.intersection(name) for name in names):
        return False
    return any(_names_noise(name, in_article) for name in names)


def _names_noise(name: list[str], in_article: bool) -> bool:
    """Whether the words of a name mean noise: "post-comments" and "related-posts" do, "share-price" does not."""
    noise = NOISE_NAMES if in_article else NOISE_NAMES | LAYOUT_NAMES
    if not noise.intersection(name) or name[0] in STATE_NAMES:
        return False
    telling = [n for n in name if n not in PLAIN_NAMES]
    return telling[-1] in noise or noise.union(CONTENT_NAMES).issuperset(telling)


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without elements that are hidden or never text. Noise names are noted."""
    blocks: list[Block] = []
    # Open elements: tag, branch, whether it is noise, part, whether it has a noise name.
    stack = [("", "", False, PAGE, False)]
    text: list[str] = []
    at, end = 0, len(page)

    def flush() -> None:
        words = " ".join("".join(text).split()) if text else ""
        if words:
            tag, branch, _, part, named = stack[-1]
            blocks.append(Block(branch, tag, words, part, named))
        text.clear()

    while at < end:
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            found = token[0]
            if not stack[-1][2] and (found[0] != "<" or found == "<"):
                text.append(html.unescape(found) if "&" in found else found)
            continue
        tag = tag.lower()
        if token[1]:
            if tag == stack[-1][0] or tag in [element[0] for element in stack]:
                if tag in BLOCKS:
                    flush()
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in SKIPPED:
            closing = re.compile(f"</{tag}", re.I).search(page, at)
            at = closing.start() if closing else end
            continue
        if tag in BLOCKS:
            flush()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if tag in VOID:
            continue
        if tag in CLOSES:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in CLOSES[tag]:
                    del stack[i:]
                    break
                if stack[i][0] in HOLDERS:
                    break
        _, branch, noise, part, named = stack[-1]
        attributes = token[3]
        in_article = part in (ARTICLE, MAIN_ARTICLE)
        own_noise = _is_noise(tag, attributes, in_article)
        own_named = _is_named_noise(tag, attributes, in_article or tag == "article")
        if noise and part == PAGE and tag in ("article", "main") and not own_noise:
            noise = any(is_noise and name not in LEFT_OPEN for name, _, is_noise, _, _ in stack if name in NOISE_TAGS | {"header"})
        if tag == "article":
            part = MAIN_ARTICLE if part in (MAIN, MAIN_ARTICLE) else ARTICLE
        elif part == PAGE and (tag == "main" or "role" in attributes and re.search(r"role\s*=\s*[\"']?main\b", attributes)):
            part = MAIN
        if tag in BLOCKS:
            names = "".join(sorted("." + re.sub(r"\d+", "", value.strip("\"'")) for key, value in _NAMED.findall(attributes)
                                   if key.lower() == "class")) if "class" in attributes else ""
            branch = f"{branch}/{tag}{names}"
        stack.append((tag, branch, noise or own_noise, part, named or own_named))
    flush()
    return blocks


def main_blocks(blocks: list[Block], unimportant: set[str] = frozenset(), texts: set[str] = frozenset()) -> list[str]:
    """The texts of the part that the page is about, without unimportant branches.

    That is the part with most text, where text in an article and next to the
    page's heading counts more; with a main part, only what stands in it is
    looked at. So a teaser or a comment marked up as an article does not
    replace a longer story outside.

    Branches that hold more than half of the text stay: they are the page.
    Those with a noise name go unless they are among ``texts`` or all there is.
    """
    blocks = [b for b in blocks if not b.named_noise or b.branch in texts] or blocks
    blocks = [b for b in blocks if b.part >= MAIN] or blocks
    sizes = dict.fromkeys([PAGE, ARTICLE, MAIN, MAIN_ARTICLE], 0)
    for b in blocks:
        sizes[b.part] += len(b.text) * (b.branch not in unimportant)
    for part in {b.part for b in blocks if b.style == "h1"}:
        sizes[part] *= HEADING_WEIGHT
    best = max(sizes, key=lambda part: (sizes[part] * (ARTICLE_WEIGHT if part in (ARTICLE, MAIN_ARTICLE) else 1), part))
    blocks = [b for b in blocks if b.part == best] or blocks
    kept = [b for b in blocks if b.branch not in unimportant]
    if 2 * sum(len(b.text) for b in kept) < sum(len(b.text) for b in blocks):
        kept = blocks
    return [b.text for b in kept]


def host(url: Column) -> Column:
    """The host of a URL in lower case; null if there is none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def judged_branches(pages: DataFrame) -> DataFrame:
    """``(site, branches, texts)``: per host, the branches of its style tree that carry little information, and
    those that carry much and hold most of the text.

    Pages with the same text count once, so that copies of an article do not
    make it look like a template.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mark(x: str) -> int:
            return int.from_bytes(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)

        for batch in batches:
            rows = []
            for site, page in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
                texts: dict[str, list[str]] = {}
                styles: dict[str, list[str]] = {}
                for b in page_blocks(page or ""):
                    texts.setdefault(b.branch, []).append(b.text)
                    styles.setdefault(b.branch, []).append(b.style)
                whole = mark("\n".join(t for ts in texts.values() for t in ts))
                size = sum(len(t) for ts in texts.values() for t in ts)
                rows += [(site, k, mark(" ".join(styles[k])), mark("\n".join(t)), whole, sum(map(len, t)) / size)
                         for k, t in texts.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6,
                                                [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()])],
                ["site", "branch", "style", "content", "page", "share"])

    seen = (pages.where(host(F.col("url")).isNotNull()).select(host(F.col("url")).alias("site"), "html")
            .mapInArrow(describe, "site string, branch string, style long, content long, page long, share double")
            .distinct())
    branch = ["site", "branch"]

    def entropy(of: str) -> DataFrame:
        # 0 if all pages are alike, 1 if all differ.
        n = F.col("n")
        return (seen.groupBy(*branch, of).agg(F.count("*").alias("n"), F.sum("share").alias("share")).groupBy(*branch)
                .agg(F.sum("n").alias("n_pages"), (F.sum("share") / F.sum("n")).alias("share"), (F.sum(n * F.ln(n)) / F.sum("n")).alias("same"))
                .where(F.col("n_pages") >= FEWEST_PAGES)
                .select(*branch, (1 - F.col("same") / F.ln("n_pages")).alias(f"{of}_entropy"),
                        F.col("share").alias(f"{of}_share")))

    importance = CONTENT_SHARE * F.col("content_entropy") + (1 - CONTENT_SHARE) * F.col("style_entropy")
    little = importance < LEAST_IMPORTANCE
    much = (importance >= TEXT_IMPORTANCE) & (F.col("content_share") >= TEXT_SHARE)
    return (entropy("content").join(entropy("style"), branch).where(little | much)
            .groupBy("site").agg(F.collect_set(F.when(little, F.col("branch"))).alias("branches"),
                                 F.collect_set(F.when(much, F.col("branch"))).alias("texts")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text`` to pages with ``url`` and ``html``: the blocks of the article, one per line.

    Character references are decoded and white space within a block becomes
    one space. A null page, or one without an article's text, gives an empty
    text; a page without a host is cleaned by its own markup alone. Repeated
    rows each get their text. All other columns stay as they are.
    """

    @F.arrow_udf("string")
    def text_of(pages_: pa.Array, branches: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(["\n".join(main_blocks(page_blocks(p or ""), set(b or ()), set(t or ()))).encode("utf-8", "replace").decode()
                         for p, b, t in zip(pages_.to_pylist(), branches.to_pylist(), texts.to_pylist())], pa.string())

    sites = stored(judged_branches(pages), "main-text")
    return (pages.select(F.struct("*").alias("page"), host(F.col("url")).alias("site")).join(sites, "site", "left")
            .select("page", text_of("page.html", "branches", "texts").alias("text"))
            .select(*[F.col(f"page.`{c}`") for c in pages.columns if c != "text"], "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
