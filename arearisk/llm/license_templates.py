"""Text templates for detecting common licences, and the category of each licence."""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
RESERVED_LICENSE_ID = "LicenseRef-Reserved"


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. ``license`` is its SPDX id."""

    license: str
    category: str
    text: str


# Each licence's category, followed by the names used for it in one-line notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-1.1": ("copyleft", "the Mozilla Public License, version 1.1"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-1.0": ("copyleft", "the GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "the GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
    RESERVED_LICENSE_ID: ("proprietary",),
}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Grant clauses taken from the licence texts and their standard headers.
_GRANT_TEXTS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "Apache-2.0": """under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1
        (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the
        License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or
        implied. See the License for the specific language governing rights and limitations under
        the License. The Original Code is""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0.""",
    "LGPL-2.0": _GNU_NOTICE.format("Library General", "2"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    RESERVED_LICENSE_ID: "All rights reserved.",
}

# Titles of the full licence texts, and the URLs that pages use to link to them.
_TITLES = {
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "LGPL-2.0": ("GNU Library General Public License Version 2, June 1991",),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "GPL-1.0": ("GNU General Public License Version 1, February 1989",),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007",),
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
}

# The six Creative Commons licences with their categories and full names, and their versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_notices(spdx_id: str, names: Iterable[str]) -> list[str]:
    return [
        *(f"Licensed under {name}" for name in names),
        f"SPDX-License-Identifier: {spdx_id}",
    ]


def _build_short_notices(spdx_id: str) -> list[str]:
    """Build notices that use only the SPDX id, plus GPL-family spellings like GPLv3 and GPL v3."""
    family, _, version = spdx_id.removesuffix(".0").partition("-")
    names = [
        spdx_id,
        *[f"{family}v{version}", f"{family} v{version}"] * ("GPL" in family),
    ]
    prefixes = ("License:", "Licensed under", "Released under", "Licensed under the")
    return [
        f"{prefix} {name}"
        for prefix, name in product(prefixes, names)
        if spdx_id != RESERVED_LICENSE_ID
    ]


def _generate_templates() -> Iterator[LicenseTemplate]:
    for spdx_id, (category, *names) in _LICENSES.items():
        texts = [*_build_notices(spdx_id, names), *_build_short_notices(spdx_id)]
        texts += [_GRANT_TEXTS.get(spdx_id), *_TITLES.get(spdx_id, ())]
        yield from (
            LicenseTemplate(spdx_id, category, text)
            for text in dict.fromkeys(texts)
            if text
        )
    for (terms, (category, name)), version in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        name = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        spdx_id, title = f"CC-{terms}-{version}", f"Creative Commons {name} {version}"
        notices = _build_notices(
            spdx_id, [f"CC {terms} {version}", f"a {title}", f"the {title}"]
        )
        url = f"creativecommons.org/licenses/{terms.lower()}/{version}"
        texts = [*notices, f"CC {terms} {version}", url]
        yield from (LicenseTemplate(spdx_id, category, text) for text in texts)


TEMPLATES = tuple(_generate_templates())
