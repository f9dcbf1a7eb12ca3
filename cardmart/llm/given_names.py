"""Common given names by script and gender.

Names that are more often another word or a place at the start of a sentence (Will, May,
Jordan) are left out.  A name stands in one list only.
"""

GIVEN_NAMES = {
    "latin female": """
        Anna Maria Laura Julia Sofia Elena Clara Emma Sarah Lucia Paula Nina Irene Alice Marta Helen
        Olivia Amelia Isla Ava Mia Ella Emily Sophie Sophia Isabella Evelyn Abigail Harper Charlotte Elizabeth Mary
        Patricia Jennifer Linda Barbara Susan Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Donna Michelle
        Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole
        Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Heather Diane Julie Joyce Victoria Kelly Christina
        Lauren Joan Judith Megan Cheryl Hannah Jacqueline Martha Gloria Teresa Theresa Ann Anne Sara Janice Kathryn Alexandra
        Eleanor Lucy Chloe Zoe Zoë Ruth Jane Fiona Claire Holly Molly Natalie Natasha Naomi Leah Lily Audrey Vanessa Veronica
        Marie Camille Léa Manon Chloé Inès Jade Louise Juliette Élise Élodie Aurélie Céline Hélène Isabelle Nathalie Sylvie
        Valérie Véronique Brigitte Monique Françoise Catherina Sandrine Delphine Margaux Mathilde Pauline Amélie Émilie Lucie
        Geneviève Jeanne Madeleine Odette Thérèse Solène Anaïs Agnès Colette Corinne Laurence Noémie
        Lena Lea Leonie Hanna Johanna Katharina Sabine Petra Monika Ursula Ingrid Renate Helga Gisela Heike Birgit Claudia
        Susanne Silke Anja Antje Katrin Kerstin Ulrike Angelika Brunhilde Greta Frieda Ida Mathilda Luisa Annika Franziska
        Svenja Nadine Jana Steffi Melanie Bettina Cornelia Elke Gabriele Hannelore Hildegard Ilse Jutta Margarete Waltraud
        María Lucía Sofía Martina Carmen Josefa Isabel Ana Pilar Teresita Rosario Raquel Cristina Beatriz Silvia Rocío Inés
        Alba Noelia Lorena Mónica Verónica Yolanda Nuria Consuelo Encarnación Montserrat Concepción Francisca Antonia Juana
        Manuela Rosa Ángela Ángeles Andrea Natalia Valentina Camila Gabriela Daniela Mariana Ximena Fernanda Guadalupe
        Alejandra Adriana Esperanza Catalina Valeria Carolina Marina Eva Giulia Francesca Chiara Elisa Alessia Federica
        Ingeborg Astrid Freya Karin Kirsten Agnieszka Katarzyna Małgorzata Joanna Magdalena Fatima Aisha Leila Yasmin Priya
        Mei Yuki Aiko""",
    "latin male": """
        John Peter Thomas Martin Daniel David Robert Paul Michael James Carlos Pablo Jean Hans Karl Mark
        Oliver Noah Liam Lucas Ethan Logan Mason Elijah Aiden Jacob Benjamin William Richard Joseph Charles Christopher
        Matthew Anthony Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Jason Edward Jeffrey Ryan Gary
        Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler
        Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Walter Harold Jeremy Keith Roger Gerald Carl Terry Sean Arthur
        Lawrence Albert Joe Bryan Billy Bruce Ralph Roy Eugene Louis Philip Phillip Johnny Harry Howard Alan Simon Stuart
        Graham Nigel Ian Neil Colin Trevor Derek Geoffrey Hugh Leonard Oscar Leo Theo Theodore Alfie Archie Connor Dylan Luke
        Callum Jamie Owen Gareth Rhys Tom Tim Ben Sam Mike Steve Dave Bob Jim Joel Isaac Gabriel Julian Frank Fred
        Pierre Jacques Michel André Philippe Alain Bernard Christophe Nicolas Laurent Frédéric Sébastien Stéphane Olivier
        François Guillaume Julien Mathieu Antoine Hugo Jules Raphaël Étienne Éric Gérard Jérôme Thierry Pascal Didier Bruno
        Yves Luc Marcel Maurice René Rémi Benoît Cédric Xavier Vincent Émile Gaston Henri Loïc Maxime Quentin Romain Sylvain
        Klaus Jürgen Wolfgang Günter Günther Helmut Horst Dieter Manfred Uwe Bernd Rainer Stefan Andreas Matthias Christian
        Markus Sven Tobias Florian Sebastian Felix Lukas Jonas Leon Finn Maximilian Moritz Niklas Jan Jens Lars Dirk
        Heinrich Heinz Friedrich Fritz Georg Gerhard Hermann Johannes Joachim Josef Kurt Ludwig Otto Ralf Rolf Rudolf Torsten
        Ulrich Volker Werner Wilhelm Erik Fabian Philipp Emil Anton
        José Antonio Manuel Francisco Juan Javier Miguel Ángel Jesús Alejandro Rafael Fernando Luis Sergio Jorge Alberto
        Álvaro Diego Adrián Raúl Enrique Ramón Vicente Iván Rubén Óscar Andrés Joaquín Eduardo Roberto Jaime Mario Ignacio
        Alfonso Salvador Ricardo Marcos Emilio Julio Guillermo Gonzalo Mateo Tomás Nicolás Matías Sebastián Joaquim Felipe
        Esteban Gustavo Hernán Rodrigo Arturo Ernesto Héctor Pedro Martín Agustín Lorenzo Giovanni Giuseppe Marco Luca
        Alessandro Matteo Francesco Paolo Stefano Gunnar Olaf Nils Piotr Krzysztof Andrzej Tomasz Jakub Mohammed Muhammad
        Ahmed Ali Omar Hassan Ibrahim Yusuf Raj Arjun Wei Hiroshi Kenji""",
    "cyrillic female": """
        Анна Мария Елена Ольга Ирина Наталья Светлана Татьяна Екатерина Анастасия Дарья Юлия Ксения Александра Виктория Полина
        Елизавета Алина Марина Людмила Галина Валентина Надежда Нина Лариса Тамара Оксана Софья София Вера Любовь Евгения
        Кристина Маргарита Алла Антонина Зоя Раиса Лидия Варвара""",
    "cyrillic male": """
        Иван Пётр Сергей Алексей Дмитрий Андрей Николай Михаил Александр Владимир Евгений Павел Максим Артём Роман Игорь Олег
        Виктор Юрий Антон Денис Кирилл Илья Никита Егор Константин Борис Василий Григорий Анатолий Валерий Вячеслав Геннадий
        Леонид Станислав Степан Тимофей Фёдор Ярослав Петр""",
    "greek female": """
        Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Κωνσταντίνα Παρασκευή Άννα Ιωάννα Ευαγγελία Χριστίνα
        Αναστασία Δέσποινα""",
    "greek male": """
        Γιώργος Γεώργιος Δημήτρης Δημήτριος Κωνσταντίνος Κώστας Νίκος Νικόλαος Γιάννης Ιωάννης Παναγιώτης Βασίλης Χρήστος
        Αθανάσιος Μιχάλης Ευάγγελος Σπύρος Αντώνης Αλέξανδρος Θεόδωρος""",
}
        