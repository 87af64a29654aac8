"""Text templates for the names, notices and grants of common licenses, labeled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Templates in a `family` are so similar that only the best match is reported."""

    license: str
    text: str
    family: str | None = None


_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""
_APACHE_GRANT = """Subject to the terms and conditions of this License, each Contributor hereby grants to You a
    perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare
    Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work"""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE_GRANT = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_CC0_DEED = """The person who associated a work with this deed has dedicated the work to the public domain by waiving
    all of his or her rights to the work worldwide under copyright law"""
_CC_ACCEPTANCE = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
    conditions of this Creative Commons {name} 4.0 International Public License"""

# GNU license names and versions, and Creative Commons license conditions, keyed by abbreviation.
_GNU = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_templates(
    spdx_id: str, *texts: str, tag_family: str | None = None
) -> list[LicenseTemplate]:
    """Build templates for a license's SPDX tag and `texts`. Templates of up to six words must match every word."""
    tag_template = LicenseTemplate(
        spdx_id, f"License-Identifier: {spdx_id}", tag_family
    )
    return [tag_template, *(LicenseTemplate(spdx_id, text) for text in texts)]


def _build_gnu_templates() -> Iterator[LicenseTemplate]:
    for abbrev, (name, versions) in _GNU.items():
        for version in versions:
            spdx_id = f"{abbrev}-{float(version)}"
            distinctive_name = f"GNU {name}" if abbrev == "GPL" else name
            yield from _build_templates(
                spdx_id, f"GNU {abbrev} v{version}", f"under the {abbrev}v{version}"
            )
            yield LicenseTemplate(
                spdx_id,
                f"{distinctive_name}, version {version}",
                f"{abbrev} by version",
            )
            yield LicenseTemplate(spdx_id, f"{distinctive_name} v{version}")
            yield LicenseTemplate(
                spdx_id, _GPL_NOTICE.format(name=name, version=version), "GNU"
            )


def _build_creative_commons_templates() -> Iterator[LicenseTemplate]:
    for abbrev, name in _CREATIVE_COMMONS.items():
        spdx_id = f"CC-{abbrev}-4.0"
        yield from (
            LicenseTemplate(spdx_id, text)
            for text in (spdx_id, f"Commons {name} 4.0", f"licenses/{abbrev}/4.0")
        )
        yield LicenseTemplate(
            spdx_id, _CC_ACCEPTANCE.format(name=name), "Creative Commons"
        )


TEMPLATES = (
    *_build_templates(
        "MIT",
        "under the MIT License",
        "The MIT License (MIT)",
        _MIT_GRANT,
        tag_family="MIT tag",
    ),
    *_build_templates("MIT-0", "MIT No Attribution", tag_family="MIT tag"),
    *_build_templates("ISC", "under the ISC License", _ISC_GRANT),
    *_build_templates(
        "Apache-2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
    ),
    *(
        LicenseTemplate("Apache-2.0", text)
        for text in ("apache.org/licenses/LICENSE-2.0", _APACHE_NOTICE, _APACHE_GRANT)
    ),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause"),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS, "BSD"),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "BSD"),
    *_build_gnu_templates(),
    *_build_templates(
        "MPL-2.0",
        *(f"Mozilla Public License {prefix} 2.0" for prefix in ("", "v.", "Version")),
        _MPL_NOTICE,
    ),
    *_build_templates(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
        _UNLICENSE_GRANT,
    ),
    *(
        LicenseTemplate("CC0-1.0", text)
        for text in ("CC0 1.0", "publicdomain/zero/1.0", _CC0_DEED)
    ),
    *_build_creative_commons_templates(),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
