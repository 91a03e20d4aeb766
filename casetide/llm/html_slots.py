"""Match a host's template against a page and extract the article from the template's slots."""

from collections import Counter
from collections.abc import Callable, Mapping
from itertools import accumulate, pairwise, takewhile
from typing import NamedTuple

from casetide.llm.html_tokens import Block, Element, Page

_NEGLIGIBLE_CHARS = 50
_MARKED_SLOT_FACTOR = 4
_FIXED_TEXT_WEIGHT = 0.1
_COPIED_ARTICLE_SHARE = 0.75
_MENU_LINK_SHARE = 0.8


class TokenRole(NamedTuple):
    """A token's equivalence class, its rank among the class's ``size`` tokens, and its slot's mean weight."""

    group: int
    rank: int
    size: int
    weight: float


Template = Mapping[int, TokenRole]


def prune_template(tokens: list[int], template: Template) -> Template:
    """Return the subset of the template that is valid for a page with these tokens.

    A valid class always has its tokens in the same order, and is fully nested between two tokens of any
    enclosing class. If two classes interleave, the smaller one is dropped as spurious.
    """
    roles = [template[token] for token in tokens if token in template]
    while (invalid_group := _find_first_violation(roles)) is not None:
        roles = [role for role in roles if role.group != invalid_group]
    valid_groups = {role.group for role in roles}
    return {
        token: role for token, role in template.items() if role.group in valid_groups
    }


def _find_first_violation(roles: list[TokenRole]) -> int | None:
    stack: list[TokenRole] = []
    for role in roles:
        is_open = any(other.group == role.group for other in stack)
        if is_open != (role.rank > 0):
            return role.group
        if is_open:
            previous = stack.pop()
            if (previous.group, previous.rank + 1) != (role.group, role.rank):
                return min(role, previous, key=lambda candidate: candidate.size).group
        if role.rank + 1 < role.size:
            stack.append(role)
    return stack[-1].group if stack else None


class Slots:
    """The slots of a page: containers with multiple blocks. Each block belongs to its innermost slot.

    Menus, adverts and similar elements vary between pages, so the template does not capture them. When
    their tags or names identify them, they are treated as boilerplate and get zero weight.
    """

    def __init__(self, page: Page):
        self._page = page
        self._furniture = _furniture(page)
        self._slot_of: dict[Element, Element] = {}
        for element in page.elements:
            is_slot = (
                element.is_box
                and element.end - element.first > 1
                or element.tag in ("article", "main", "body")
            )
            self._slot_of[element] = (
                element if is_slot else self._slot_of[element.parent]
            )
        self.weights = self._weigh(page.blocks)

    def article(self, template: Template) -> str:
        """Extract the text of the slot with the most non-template content, on this page and across the host."""
        template = prune_template(self._page.tokens, template)
        template_chars = self._weigh(
            [block for block in self._page.blocks if block.token in template]
        )
        content_elements = [
            block.element
            for block in self._page.blocks
            if block.element not in self._furniture
        ]
        slots_after_headline = {
            self._slot_of[element]
            for previous, element in pairwise(content_elements)
            if previous.tag == "h1"
        }

        def score_slot(slot: Element) -> float:
            page_weight = self.weights[slot]
            host_weight = (
                template[slot.token].weight if slot.token in template else page_weight
            )
            page_weight, host_weight = (
                max(weight - (1 - _FIXED_TEXT_WEIGHT) * template_chars[slot], 0)
                for weight in (page_weight, host_weight)
            )
            n_signals = (
                (slot.article is not None)
                + (slot.tag == "main")
                + (slot in slots_after_headline)
            )
            return (
                (page_weight + _NEGLIGIBLE_CHARS)
                * (host_weight + _NEGLIGIBLE_CHARS)
                * _MARKED_SLOT_FACTOR**n_signals
            )

        main_slot = max(
            (slot for slot in self._slot_of.values() if slot not in self._furniture),
            key=score_slot,
        )
        first, end = self._extent(main_slot, template)
        blocks = self._prose(main_slot, first, end)
        non_template_blocks = [block for block in blocks if block.token not in template]
        # A slot that is nearly all template text is an article duplicated across the host, so keep that text.
        if _total_text_length(non_template_blocks) > (
            1 - _COPIED_ARTICLE_SHARE
        ) * _total_text_length(blocks):
            blocks = self._authored(blocks, main_slot, template)
        if blocks and not blocks[0].is_heading:
            blocks = self._headlines_in_headers(first, template)[-1:] + blocks
        return " ".join(block.text for block in blocks)

    def _weigh(self, blocks: list[Block]) -> Counter[Element]:
        """Count the characters per slot, excluding links and boilerplate."""
        weights = Counter()
        for block in blocks:
            if block.element not in self._furniture:
                weights[self._slot_of[block.element]] += (
                    len(block.text) - block.linked_chars
                )
        return weights

    def _extent(self, main_slot: Element, template: Template) -> tuple[int, int]:
        """Return the block range of the enclosing ``<article>``, or else from the headline through the slot's last section."""
        if main_slot.article:
            return main_slot.article.first, main_slot.article.end
        blocks = self._page.blocks
        in_sections = main_slot.named or main_slot.tag == "section"
        content_indexes = [
            index
            for index, block in enumerate(blocks)
            if block.element not in self._furniture
            and (
                (slot := self._slot_of[block.element]) is main_slot
                or in_sections
                and slot.kind == main_slot.kind
            )
        ]
        if not content_indexes:
            return 0, 0
        headline_indexes = [
            index
            for index, block in enumerate(blocks[: content_indexes[-1] + 1])
            if block.element.tag == "h1"
            and block.element not in self._furniture
            and block.token not in template
        ]
        first = min([content_indexes[0], *headline_indexes[-1:]])
        return first, self._continued(first, content_indexes[-1] + 1, template)

    def _continued(self, first: int, end: int, template: Template) -> int:
        """Extend ``end`` over paragraphs that continue below the headline in later containers of the same kind."""
        container = self._page.blocks[end - 1].element.parent
        if not (
            container
            and container.parent
            and container.parent.first == first < container.first
        ):
            return end

        def is_continuation(block: Block) -> bool:
            is_paragraph = (
                block.element.tag == "p" and block.element.parent.kind == container.kind
            )
            return (
                is_paragraph
                and block.token not in template
                or block.element in self._furniture
            )

        return end + len(
            list(
                takewhile(
                    is_continuation, self._page.blocks[end : container.parent.end]
                )
            )
        )

    def _prose(self, main_slot: Element, first: int, end: int) -> list[Block]:
        """Return the blocks in a range, excluding boilerplate and any menus, banners or teasers detected by link density."""
        blocks = self._page.blocks
        cumulative_link_excess = [
            0,
            *accumulate(
                block.linked_chars - _MENU_LINK_SHARE * len(block.text)
                for block in blocks
            ),
        ]

        def is_navigation(element: Element) -> bool:
            if element.first == element.end or element.covers(main_slot):
                return False
            is_link_dense = (
                cumulative_link_excess[element.end]
                > cumulative_link_excess[element.first]
            )
            if element.end - element.first == 1:
                return (
                    is_link_dense
                    and element.is_panel
                    and not blocks[element.first].is_heading
                )
            precedes_main = (
                first < element.first
                and element.end <= main_slot.first
                and element.kind != main_slot.kind
            )
            return (
                is_link_dense
                or precedes_main
                and element.is_panel
                and cumulative_link_excess[element.first + 1]
                > cumulative_link_excess[element.first]
            )

        excluded = self._furniture | _with_descendants(self._page, is_navigation)
        return [block for block in blocks[first:end] if block.element not in excluded]

    def _authored(
        self, blocks: list[Block], main_slot: Element, template: Template
    ) -> list[Block]:
        """Filter out template text and any content the template injects into or after the article.

        Regardless of its name, a panel counts as injected if the template labels it, e.g. with "Advertisement"
        above or "Reply" below. So does a plain-text panel that is the only one of its kind, interrupts the
        paragraphs and shares the main slot's equivalence class, as no author would use it in every article.
        """
        labelled_kinds = self._labelled_kinds(blocks, main_slot, template)
        paragraphs = [
            block.element
            for block in blocks
            if block.element.tag == "p" and block.element.parent is main_slot
        ]
        headings = [
            block.element
            for block in blocks
            if block.is_heading and block.token not in template
        ]
        main_group = (
            template[main_slot.token].group if main_slot.token in template else None
        )
        kind_counts = Counter(block.element.kind for block in blocks)
        singletons = {
            block.element for block in blocks if kind_counts[block.element.kind] == 1
        }

        def is_injected(element: Element) -> bool:
            if not element.is_panel or any(
                map(element.covers, [main_slot, *headings[:1]])
            ):
                return False
            interrupts_body = (
                element in singletons
                and bool(paragraphs)
                and paragraphs[0].end <= element.first < paragraphs[-1].first
            )
            in_main_class = (
                element.token in template
                and template[element.token].group == main_group
            )
            return element.kind in labelled_kinds or interrupts_body and in_main_class

        injected_elements = _with_descendants(self._page, is_injected)
        content_blocks = []
        for block in blocks:
            if block.element in injected_elements:
                continue
            if block.token not in template:
                content_blocks.append(block)
            elif content_blocks and block.opens_trailer:
                break
        return content_blocks

    def _labelled_kinds(
        self, blocks: list[Block], main_slot: Element, template: Template
    ) -> set[int]:
        """Return the kinds of the slots that start or end with template text.

        If the main slot also starts with a template heading, as in a recipe, such headings belong to the article.
        """
        page_blocks = self._page.blocks
        leading_blocks = page_blocks[main_slot.first : main_slot.end][:1]
        has_template_heading = any(
            block.is_heading and block.token in template for block in leading_blocks
        )
        return {
            slot.kind
            for slot in {self._slot_of[block.element] for block in blocks}
            for boundary_block in (page_blocks[slot.first], page_blocks[slot.end - 1])
            if boundary_block.token in template
            and self._slot_of[boundary_block.element] is slot
            and boundary_block.element not in self._furniture
            and not (has_template_heading and boundary_block.is_heading)
        } - {main_slot.kind}

    def _headlines_in_headers(self, end: int, template: Template) -> list[Block]:
        """Return the ``<h1>`` blocks before ``end`` that are inside a header and, unlike the site name, vary by page."""
        return [
            block
            for block in self._page.blocks[:end]
            if block.element.tag == "h1"
            and block.element.token in template
            and block.token not in template
            and _collect_hints(block.element) == {"header"}
        ]


def _collect_hints(element: Element | None) -> set[str]:
    hints = set()
    while element:
        hints |= element.hints
        element = element.parent
    return hints


def _with_descendants(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements matching ``predicate`` and all their descendants."""
    matched = set()
    for element in page.elements:
        if element.parent in matched or predicate(element):
            matched.add(element)
    return matched


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _furniture(page: Page) -> set[Element]:
    """Return boilerplate elements and their descendants. Main content wrappers are exempt, regardless of name."""
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    content_ancestors = set()
    for element in reversed(page.elements):
        if element in content_ancestors or element.tag in ("main", "h1"):
            content_ancestors.update((element, element.parent))

    def is_wrapper(element: Element) -> bool:
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        return (
            element in content_ancestors and has_most_text and element.tag != "header"
        )

    return _with_descendants(
        page, lambda element: bool(element.hints) and not is_wrapper(element)
    )
