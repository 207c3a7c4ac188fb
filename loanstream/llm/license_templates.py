"""Text templates for common licence notices, labelled by SPDX identifier."""

from pathlib import Path

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_COMMONS_NOTICE = "Licensed under a Creative Commons {name} 4.0 International License."
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
)

# Warranty disclaimers, appended to each licence's longest notice above to form its full text.
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of substitute "
    "goods or services; loss of use, data, or profits; or business interruption) however caused "
    "and on any theory of liability, whether in contract, strict liability, or tort (including "
    "negligence or otherwise) arising in any way out of the use of this software, even if advised "
    "of the possibility of such damage."
)
_DISCLAIMERS = {
    "MIT": (
        'The Software is provided "as is", without warranty of any kind, express or implied, '
        "including but not limited to the warranties of merchantability, fitness for a particular "
        "purpose and noninfringement. In no event shall the authors or copyright holders be liable "
        "for any claim, damages or other liability, whether in an action of contract, tort or "
        "otherwise, arising from, out of or in connection with the Software or the use or other "
        "dealings in the Software."
    ),
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": (
        'The software is provided "as is" and the author disclaims all warranties with regard to '
        "this software including all implied warranties of merchantability and fitness. In no "
        "event shall the author be liable for any special, direct, indirect, or consequential "
        "damages or any damages whatsoever resulting from loss of use, data or profits, whether in "
        "an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software."
    ),
}

# Title lines that appear at the start of the longer licences.
TITLES = (
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *(
        (f"CC-{code}-4.0", f"{name} 4.0 International")
        for code, name in _CREATIVE_COMMONS.items()
    ),
)

NO_GRANT = "LicenseRef-All-Rights-Reserved"


def load_templates(folder: str) -> list[tuple[str, str]]:
    """Load full licence texts from a local folder, using file names without ``.txt`` as ids."""
    files = sorted(path for path in Path(folder).iterdir() if not path.is_symlink())
    return [
        (path.name.removesuffix(".txt"), path.read_text(encoding="utf-8"))
        for path in files
    ]


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence id, text) pairs."""
    templates = list(_NOTICES)
    templates += [
        (name, f"{dict(_NOTICES)[name]} {disclaimer}")
        for name, disclaimer in _DISCLAIMERS.items()
    ]
    for license_id, (name, version) in _GNU_LICENSES.items():
        templates += [
            (license_id, _GNU_HEADER.format(name=name, version=version)),
            (license_id, f"Licensed under the GNU {name}, version {version}."),
        ]
    for code, name in _CREATIVE_COMMONS.items():
        templates += [
            (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0."),
            (f"CC-{code}-4.0", _COMMONS_NOTICE.format(name=name)),
        ]
    # Add these for every licence so their shared words do not bias matching towards any one.
    tag_formats = ("SPDX-License-Identifier: {}", "Released under the {} License.")
    tags = [(name, fmt.format(name)) for name in dict(templates) for fmt in tag_formats]
    return list(dict.fromkeys([*templates, *tags, (NO_GRANT, "All rights reserved.")]))
