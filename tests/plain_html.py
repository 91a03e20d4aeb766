"""A deliberately simple reference table extractor used to verify the library. Requires well-formed HTML."""

import html
import re

_ATTRIBUTES_PATTERN = r"""(?:"[^"]*"|'[^']*'|[^>"'])*"""
_TABLE_PATTERNS = {
    "country": r"""\sid=["']main["']""",
    "province": r"""\sclass=["']wikitable sortable["']""",
}


def extract_table(page_html: str, topic: str) -> list[list[str]]:
    page_html = re.sub(r"(?s)<!--.*?-->", "", page_html)
    opening_tag = re.search(
        rf"(?i)<table[^>]*{_TABLE_PATTERNS[topic]}[^>]*>", page_html
    )
    if not opening_tag:
        return []
    table_html = _extract_table_markup(page_html[opening_tag.end() :])
    rows = re.findall(r"(?is)<tr>(.*?)</tr>", table_html)

    cells = {}
    for y, row in enumerate(rows):
        for attributes, content in re.findall(
            rf"(?is)<t[dh]({_ATTRIBUTES_PATTERN})>(.*?)</t[dh]>", row
        ):
            x = next(x for x in range(len(cells) + 1) if (y, x) not in cells)
            for row_offset in range(_parse_span("rowspan", attributes)):
                for col_offset in range(_parse_span("colspan", attributes)):
                    cells[y + row_offset, x + col_offset] = " ".join(
                        html.unescape(_strip_tags(content)).split()
                    )

    if thead := re.search(r"(?is)<thead>.*?</thead>", table_html):
        first_data_row = thead[0].lower().count("<tr>")
    else:
        first_data_row = next(
            (y for y, row in enumerate(rows) if "<td" in row.lower()), len(rows)
        )
    num_columns = max((x + 1 for _, x in cells), default=0)
    return [
        [cells.get((y, x), "") for x in range(num_columns)]
        for y in range(first_data_row, len(rows))
    ]


def _extract_table_markup(remaining_html: str) -> str:
    """Return the markup up to the table's closing tag, with nested tables flattened to text."""
    parts, depth = [], 0
    for fragment in re.split(r"(?i)(</?table[^>]*>)", remaining_html):
        depth += fragment.lower().startswith("<table")
        parts.append(_strip_tags(fragment) if depth else fragment)
        depth -= fragment.lower().startswith("</table")
        if depth < 0:
            break
    return "".join(parts)


def _strip_tags(markup: str) -> str:
    return re.sub(f"<{_ATTRIBUTES_PATTERN}>", "", markup)


def _parse_span(name: str, attributes: str) -> int:
    match = re.search(rf'(?i){name}="(\d+)"', attributes)
    return int(match[1]) if match else 1
