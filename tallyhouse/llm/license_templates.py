"""Text templates for detecting common licenses, keyed by SPDX identifier.

Each entry lists the license's usual short notices and the opening or distinctive clause of its
full text.
"""

# A plain "all rights reserved" notice. It also appears in open-source license headers, in which
# case the open-source license takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)


def _build_gnu_templates(name: str, abbreviation: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name}, version {version}.",
        f"Released under the {abbreviation} version {version} ({abbreviation}v{version}).",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version.",
    )


def _build_creative_commons_templates(name: str, abbreviation: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {abbreviation} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _build_gnu_templates("Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_CLAUSES),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ),
    "CC-BY-4.0": _build_creative_commons_templates("Attribution", "BY"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "Attribution-NonCommercial", "BY-NC"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "Attribution-NoDerivatives", "BY-ND"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "Attribution-ShareAlike", "BY-SA"
    ),
    "CC0-1.0": (
        "Dedicated to the public domain under Creative Commons CC0 1.0 Universal.",
    ),
    "GPL-2.0": _build_gnu_templates("General Public License", "GPL", "2"),
    "GPL-3.0": _build_gnu_templates("General Public License", "GPL", "3"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.1": _build_gnu_templates("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General Public License", "LGPL", "3"),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
