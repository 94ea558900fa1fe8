"""Text templates for licence detection, keyed by SPDX identifier.

Words in square brackets distinguish a licence from similar ones and are all required for a match.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a ``license``."""

    license: str
    wording: str


# The grant text of each licence, as published by the licence steward.
_NOTICES = {
    "Apache-2.0": """Licensed under the [Apache] License, Version [2].0 (the "License"); you may
        not use this file except in compliance with the License. You may obtain a copy of the
        License at""",
    "BSD-2-Clause": """[Redistribution] and use in source and [binary] forms, with or without
        modification, are permitted provided that the following conditions are met: Redistributions
        of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""",
    "BSL-1.0": """[Permission] is hereby granted, free of charge, to any person or [organization]
        obtaining a copy of the software and accompanying documentation covered by this license
        (the "Software") to use, reproduce, display, distribute, execute, and [transmit] the
        Software""",
    "ISC": """[Permission] to use, copy, modify, and/or distribute this software for any purpose
        with or without [fee] is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """[Permission] is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, [sublicense], and/or sell copies of the Software""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla] Public License,
        v. [2].0.""",
    "Unlicense": "This is free and [unencumbered] software released into the public domain.",
    "Zlib": """[Permission] is granted to anyone to use this software for any purpose, including
        commercial applications, and to [alter] it and redistribute it freely, subject to the
        following restrictions""",
    "LicenseRef-All-Rights-Reserved": "[All rights reserved].",
}
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to [endorse] or promote products derived from this software without specific prior
    written permission."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version [{version}] of the
    License"""

# The GNU licences with their versions.
_GNU_LICENSES = {
    "GPL": ("[GNU] General Public License", ("2", "3")),
    "LGPL": ("[GNU Lesser] General Public License", ("2.1", "3")),
    "AGPL": ("[GNU Affero] General Public License", ("3",)),
}
# Creative Commons licence variants and the full names of their abbreviated terms.
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
# Names of other licences as they appear in "licensed under ..." statements.
_LICENSE_NAMES = {
    "Apache-2.0": "the [Apache] License, Version [2].0",
    "BSD-2-Clause": "the [BSD 2]-Clause License",
    "BSD-3-Clause": "the [BSD 3]-Clause License",
    "BSL-1.0": "the [Boost] Software License, Version 1.0",
    "CC0-1.0": "[CC0] 1.0",
    "EPL-2.0": "the [Eclipse] Public License [2].0",
    "GFDL-1.3": "the [GNU] Free [Documentation] License, Version [1.3]",
    "ISC": "the [ISC] License",
    "MIT": "the [MIT] License",
    "MPL-2.0": "the [Mozilla] Public License [2].0",
}


def standard_templates() -> list[Template]:
    """Build templates for common licence notices, "licensed under ..." statements and SPDX tags."""
    notices = list(_NOTICES.items())
    names = list(_LICENSE_NAMES.items())
    notices.append(("BSD-3-Clause", f"{_NOTICES['BSD-2-Clause']} {_BSD_THIRD_CLAUSE}"))
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            notices.append((spdx_id, _GNU_NOTICE.format(name=name, version=version)))
            names.append((spdx_id, f"the {name}, version [{version}]"))
    for variant in _CREATIVE_COMMONS_VARIANTS:
        full_name = " ".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        for version in ("3", "4"):
            spdx_id = f"CC-{variant}-{version}.0"
            names.append((spdx_id, f"[CC {variant} {version}].0"))
            names.append((spdx_id, f"Creative [Commons {full_name} {version}].0"))
    statements = [(spdx_id, f"licensed under {name}") for spdx_id, name in names]
    tags = [
        (name, f"SPDX-License-Identifier: [{name}]") for name in dict(notices + names)
    ]
    return [Template(*entry) for entry in notices + statements + tags]
