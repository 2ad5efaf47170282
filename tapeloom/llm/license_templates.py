"""Templates for license detection: short names and standard notices of common public licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    name: str
    label: str
    text: str


BASE_PHRASES = (
    LicenseTemplate("cc-by name", "cc-by", "CC BY"),
    LicenseTemplate("gpl name", "gpl", "General Public License"),
    LicenseTemplate("reserved phrase", "reserved", "All rights reserved"),
)

LICENSE_NAMES = (
    LicenseTemplate("agpl name", "agpl", "Affero General Public License"),
    LicenseTemplate("apache name", "apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache short name", "apache-2.0", "Apache License 2.0"),
    LicenseTemplate("bsd name", "bsd", "BSD License"),
    LicenseTemplate("cc-by long name", "cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0"),
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License"),
)

LICENSE_NOTICES = (
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
