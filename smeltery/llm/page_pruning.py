"""Score a page's DOM branches against its site style tree and prune the boilerplate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from smeltery.llm.html_blocks import ElementRole

# Pseudocounts: a node's entropy is smoothed with this many pages of unique text, so that chance
# repetition on a small site is not mistaken for a template. Article nodes need more evidence.
_DOUBT, _DOUBT_IN_ARTICLE = 1, 4


class NodeDiversity(NamedTuple):
    """Content and presentation diversity of a style tree node across its `pages`, from 0 to 1."""

    pages: int = 1
    content: float = 1.0
    presentation: float = 1.0


@dataclass(slots=True)
class _Branch:
    parent: "_Branch | None"
    role: int
    variety: NodeDiversity
    chars: int = 0
    link_chars: int = 0
    # Aggregated over the node and its descendants:
    all_chars: int = 0
    has_title: bool = False
    has_main: bool = False
    judged_chars: int = 0
    weighted_chars: float = 0.0
    is_anchored: bool = False
    # Derived from the node and its ancestors:
    in_article: bool = False
    is_furniture: bool = False
    importance: float = 0.0
    is_cut: bool = False


def select_main_text(
    nodes: Sequence[tuple[int, int, int, int]],
    blocks: Sequence[tuple[int, str, int]],
    style_tree: Mapping[int, NodeDiversity],
    threshold: float,
    use_markup: bool,
) -> str:
    """Prune branches scoring below `threshold` and join the remaining blocks with blank lines.

    A node's text is scored by how much it varies across the site. A branch is important if either
    its length-weighted text or its layout varies. Otherwise the whole branch is pruned, including
    incidental dates or counters, unless it contains the page's main text. With `use_markup`, link
    text is down-weighted, and text marked as boilerplate or outside a marked article scores zero.
    """
    branches: list[_Branch] = []
    default_diversity = NodeDiversity()
    for path, parent_idx, _, role in nodes:
        parent = branches[parent_idx] if branches else None
        branches.append(
            _Branch(parent, role * use_markup, style_tree.get(path, default_diversity))
        )
    for node_idx, text, link_chars in blocks:
        branches[node_idx].chars += len(text)
        branches[node_idx].link_chars += link_chars * use_markup
    _resolve_roles(branches)
    _score_branches(branches, threshold)
    for branch in branches[1:]:
        content_score = branch.weighted_chars / max(branch.judged_chars, 1)
        importance = 1 - (1 - content_score) * (1 - branch.variety.presentation)
        branch.is_cut = branch.parent.is_cut or (
            importance < threshold and not branch.is_anchored
        )
    keep_mask = [
        not branch.is_cut and 0 < branch.importance >= threshold for branch in branches
    ]
    return "\n\n".join(text for node_idx, text, _ in blocks if keep_mask[node_idx])


def _resolve_roles(branches: Sequence[_Branch]) -> None:
    for branch in reversed(branches):
        branch.all_chars += branch.chars
        branch.has_title |= branch.role == ElementRole.TITLE
        branch.has_main |= branch.role == ElementRole.MAIN
        if parent := branch.parent:
            parent.all_chars += branch.all_chars
            parent.has_title |= branch.has_title
            parent.has_main |= branch.has_main
    for branch in branches[1:]:
        branch.in_article = branch.parent.in_article or branch.role in (
            ElementRole.ARTICLE,
            ElementRole.MAIN,
        )
        branch.is_furniture = (
            branch.parent.is_furniture or branch.role == ElementRole.FURNITURE
        )
        if branch.role == ElementRole.SUSPECT or (
            branch.role == ElementRole.HEADER and not branch.in_article
        ):
            wraps_page = (
                branch.has_title and 2 * branch.all_chars > branches[0].all_chars
            )
            branch.is_furniture |= not (branch.has_main or wraps_page)


def _score_branches(branches: Sequence[_Branch], threshold: float) -> None:
    text_branches = [
        branch for branch in branches if branch.chars and not branch.is_furniture
    ]
    for branch in text_branches:
        num_pages, content_diversity, _ = branch.variety
        pseudocount = _DOUBT_IN_ARTICLE if branch.in_article else _DOUBT
        branch.importance = (num_pages * content_diversity + pseudocount) / (
            num_pages + pseudocount
        )
        if not branch.in_article:
            branch.importance *= 1 - branch.link_chars / branch.chars
        branch.weighted_chars = branch.importance * branch.chars
    if (
        sum(
            branch.weighted_chars * (1 if branch.in_article else -1)
            for branch in text_branches
        )
        > 0
    ):
        for branch in text_branches:
            if not branch.in_article and branch.role != ElementRole.TITLE:
                branch.importance = branch.weighted_chars = 0.0
    main_branch = max(
        text_branches, key=lambda branch: branch.weighted_chars, default=None
    )
    # Normalize article scores by the body's score, as the body may be duplicated across the site.
    scale = main_branch.importance if main_branch and main_branch.in_article else 1.0
    for branch in text_branches:
        branch.importance /= scale if branch.in_article else 1.0
        is_main_text = (
            branch is main_branch
            or branch.in_article
            or branch.role == ElementRole.TITLE
        )
        branch.is_anchored, branch.judged_chars = (
            is_main_text and branch.importance >= threshold,
            branch.chars,
        )
    for branch in reversed(branches[1:]):
        branch.parent.judged_chars += branch.judged_chars
        branch.parent.weighted_chars += branch.weighted_chars
        branch.parent.is_anchored |= branch.is_anchored
