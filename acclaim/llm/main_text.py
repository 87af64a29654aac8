"""Extract a page's main text using the per-branch importance scores from the site style tree.

The *body* is the branch with the most importance-weighted text. The main subtree is the smallest one containing the
body and its headline, or their enclosing `<article>`. Only low-importance branches and declared boilerplate are pruned.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from acclaim.llm.html_outline import GENERIC_TAGS, TextBlock, BoilerplateHint, Outline

# Lower bound on branch importance, so a site whose pages are all identical still yields a main text.
_FLOOR = 0.01
# Importance-weighted characters that declared boilerplate without a heading needs to be treated as main content.
_STORY_CHARS = 100


@dataclass(frozen=True)
class PruningConfig:
    """Weights and thresholds for scoring and pruning branches.

    Presentation is weighted by `1 - attenuation ** styles`, and per-page importance decreases with link density.
    Within the main subtree, a branch needs `share` of the body's importance, unless it is a subheading.

    Markup provides only hints, which are the sole signal for single-page hosts. When selecting the body, text is
    weighted by `article_weight` in an `<article>` with an `<h1>`, and by `declared_weight` in a form or an element with
    an explicit name like "comments". A name like "comments-open" marks suspected boilerplate: its text is weighted by
    `suspect_weight` and kept if it has that fraction of the body's importance. `names=False` ignores all names.
    """

    attenuation: float = 0.9
    share: float = 0.25
    article_weight: float = 10.0
    declared_weight: float = 0.05
    suspect_weight: float = 0.5
    names: bool = True


def main_text(
    outline: Outline, importance: Mapping[int, float], config: PruningConfig
) -> str:
    """Return the retained blocks, one per line. `importance` covers the branches shared with the site's other pages."""
    return (
        "\n".join(_PageStats(outline, importance, config).main_blocks())
        if outline.blocks
        else ""
    )


class _PageStats:
    """Per-branch statistics for a page. Parents are ordered before their children."""

    def __init__(
        self, outline: Outline, importance: Mapping[int, float], config: PruningConfig
    ):
        self.branches = outline.branches
        self.blocks = outline.blocks
        self.pruning = config
        self.chars = [0] * len(self.branches)
        for block in self.blocks:
            self.chars[block.branch] += len(block.text)
        hint_weights = {
            BoilerplateHint.NONE: 1.0,
            BoilerplateHint.SUSPECT: config.suspect_weight,
            BoilerplateHint.DECLARED: config.declared_weight,
        }
        self.varying = []
        self.weights = []
        self.priors = []
        self.articles = []
        for idx, branch in enumerate(self.branches):
            self.varying.append(max(importance.get(idx, 1.0), _FLOOR))
            self.weights.append(
                self.varying[-1]
                * max(1 - (branch.link_chars / (self.chars[idx] or 1)) ** 2, _FLOOR)
            )
            self.priors.append(
                min(hint_weights[branch.hint], self.priors[branch.parent] if idx else 1)
            )
            self.articles.append(
                idx
                if branch.tag == "article"
                else self.articles[branch.parent] if idx else None
            )
        articles_with_h1 = {
            self.articles[block.branch] for block in self.blocks if block.heading == 1
        } - {None}
        boosts = [
            config.article_weight if article in articles_with_h1 else 1
            for article in self.articles
        ]
        # A branch with many repeated elements is more likely a list of comments or teasers than main content.
        repeat_penalties = [branch.elements**-0.5 for branch in self.branches]
        self.merits = list(
            map(
                math.prod,
                zip(self.weights, self.chars, self.priors, boosts, repeat_penalties),
            )
        )
        self.body = self.merits.index(max(self.merits))

    def main_blocks(self) -> list[str]:
        root = self._main_root()
        body_ancestors = self._ancestors(self.body)
        retained = self._pruned(root, set())
        if all(block.heading for block in retained):
            retained = self._pruned(root, body_ancestors)
        in_boilerplate = any(
            self.branches[idx].hint == BoilerplateHint.DECLARED
            for idx in self._ancestors(root)
        )
        has_heading_and_prose = len({bool(block.heading) for block in retained}) == 2
        if (
            in_boilerplate
            and not has_heading_and_prose
            and self.weights[self.body] * self.chars[self.body] < _STORY_CHARS
        ):
            return []
        return [block.text for block in retained]

    def _main_root(self) -> int:
        article = self.articles[self.body]
        if article and any(
            block.heading and self.articles[block.branch] == article
            for block in self.blocks
        ):
            return article
        headline = self._headline()
        min_score = self.pruning.share * self.merits[self.body]
        top_branches = [
            idx
            for idx, score in enumerate(self.merits)
            if score >= min_score and not article
        ]
        root = reduce(
            self._common_ancestor,
            top_branches if headline is None else [headline],
            self.body,
        )
        # Unnamed siblings are indistinguishable, so the main content may continue in them.
        branch = self.branches[root]
        if (
            branch.label in GENERIC_TAGS
            and sum(
                (other.parent, other.label) == branch[:2] for other in self.branches
            )
            > 1
        ):
            root = branch.parent
        return self.articles[root] or root

    def _headline(self) -> int | None:
        """Return the branch of the highest-level important `<h1>` or `<h2>` up to the body's end (the last on ties)."""
        end = max(
            idx for idx, block in enumerate(self.blocks) if block.branch == self.body
        )
        min_weight = (
            self.pruning.share * self.weights[self.body] * self.priors[self.body]
        )
        headings = [
            block
            for block in reversed(self.blocks[: end + 1])
            if block.heading in (1, 2)
        ]
        important = [
            block
            for block in headings
            if self.weights[block.branch] * self.priors[block.branch] >= min_weight
        ]
        return (
            min(important, key=lambda block: block.heading).branch
            if important
            else None
        )

    def _pruned(self, root: int, exempt_branches: set[int]) -> list[TextBlock]:
        """Return the blocks retained under `root`, ignoring the boilerplate hints of `exempt_branches`."""
        subtree_weights = self._composite_weights()
        included = {root}
        thresholds = {
            BoilerplateHint.NONE: 0,
            BoilerplateHint.SUSPECT: self.pruning.suspect_weight,
            BoilerplateHint.DECLARED: math.inf,
        }
        for idx, branch in enumerate(self.branches):
            is_allowed = (
                idx in exempt_branches
                or subtree_weights[idx]
                >= thresholds[branch.hint] * self.weights[self.body]
            )
            if is_allowed and branch.parent in included:
                included.add(idx)

        def is_important(branch: int) -> bool:
            weight = (
                self.varying[branch] if self.articles[branch] else self.weights[branch]
            )
            return weight >= self.pruning.share * self.weights[self.body]

        prose_branches = {block.branch for block in self.blocks if not block.heading}
        blocks = [block for block in self.blocks if block.branch in included]
        important_indices = [
            idx for idx, block in enumerate(blocks) if is_important(block.branch)
        ]
        trimmed = (
            blocks[important_indices[0] : important_indices[-1] + 1]
            if important_indices
            else []
        )
        return [
            block
            for block in trimmed
            if is_important(block.branch) or block.branch not in prose_branches
        ]

    def _composite_weights(self) -> list[float]:
        """Return the mean importance of all text in each branch's subtree, aggregated bottom-up."""
        chars, weighted_chars = list(self.chars), [
            weight * chars for weight, chars in zip(self.weights, self.chars)
        ]
        for idx in range(len(chars) - 1, 0, -1):
            chars[self.branches[idx].parent] += chars[idx]
            weighted_chars[self.branches[idx].parent] += weighted_chars[idx]
        return [
            weighted / (total or 1) for weighted, total in zip(weighted_chars, chars)
        ]

    def _ancestors(self, idx: int) -> set[int]:
        ancestors = {idx}
        while idx:
            ancestors.add(idx := self.branches[idx].parent)
        return ancestors

    def _common_ancestor(self, a: int, b: int) -> int:
        while a != b:
            a, b = min(a, b), self.branches[max(a, b)].parent
        return a
